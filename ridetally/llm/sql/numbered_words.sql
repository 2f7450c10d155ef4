-- uses: document_words
SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
FROM document_words
