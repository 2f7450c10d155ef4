import pytest

from ridetally.llm.license_templates import standard_templates
from ridetally.llm.licenses import LicenseScanner, scan_licenses
from ridetally.llm.queries import license_notices, read_documents
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import values

LICENSE_BY_SENTENCE = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-rights-reserved",
}
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. {} THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ADVERTISING_CLAUSE = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization.
"""
ENDORSEMENT_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def test_uniquely_identifies_each_template_in_surrounding_text(scanner):
    for seed, template in enumerate(standard_templates()):
        text = f"{random_text(seed, 80)} {template.text} {random_text(-seed - 1, 80)}"
        actual = [
            (notice.license, notice.similarity) for notice in scanner.notices(text)
        ]
        assert actual == [(template.license, 1.0)]


def test_ranks_matching_template_first(scanner):
    words = "licensed under the gnu lesser general public license version 3".split()
    (_, best_match), *_ = scanner.ranking(words)
    assert best_match.license == "LGPL-3.0"


def test_reports_missing_and_added_words(scanner):
    # The license grant was altered for this test.
    text = """é /* Permission is hereby granted, free of charge, to any CUSTOMER obtaining a copy
     * of this software and associated documentation files (the "Software"), to deal
     * in the Software without restriction */"""
    (notice,) = scanner.notices(text)
    assert (notice.missing_words, notice.added_words) == (["person"], ["customer"])
    assert (notice.license, notice.start, notice.stop) == ("MIT", 5, len(text) - 3)


@pytest.mark.parametrize("more_words", [0, 2000])
def test_reports_clause_inserted_into_full_license_text(scanner, more_words):
    # A synthetic clause written for this test.
    clause = f"Commercial use is forbidden {random_text(1, more_words)}"
    altered, verbatim = scanner.notices(MIT.format(clause) + MIT.format(""))
    assert (altered.license, altered.missing_words) == ("MIT", [])
    assert (altered.added_words, verbatim.added_words) == (clause.lower().split(), [])


def test_detects_notice_nested_in_full_license_text(scanner):
    # The license text was altered for this test.
    notices = scanner.notices(MIT.format("All rights reserved."))
    assert [notice.license for notice in notices] == ["MIT", "All-rights-reserved"]


def test_distinguishes_bsd_variants_by_clauses(scanner):
    clauses = [
        "",
        f"3. {ENDORSEMENT_CLAUSE}",
        f"3. {ADVERTISING_CLAUSE} 4. {ENDORSEMENT_CLAUSE}",
    ]
    notices = scanner.notices("".join(BSD.format(clause) for clause in clauses))
    actual = [
        (notice.license, notice.similarity, notice.added_words) for notice in notices
    ]
    assert actual == [(f"BSD-{n}-Clause", 1.0, []) for n in (2, 3, 4)]


def test_ignores_incidental_license_mentions(scanner):
    assert (
        scanner.notices("Drivers licensed under the old law ask what a MIT License is.")
        == []
    )


def test_handles_edge_case_rows(spark):
    two_notices = "Released under the MIT License. All rights reserved."
    long_text = f"{random_text(1, 100_000)} {'Licensed under the ISC License. ' * 300}{two_notices[:31]}"
    rows = [(None, two_notices), (1, None), (2, ""), (3, long_text), (3, long_text)]
    scanned_df = scan_licenses(
        with_conflicting_columns(table(spark, rows), "license", "notices")
    )
    assert values(scanned_df.selectExpr("doc_id", "license", "size(notices) AS n")) == [
        (None, "All-rights-reserved", 2),
        (1, None, 0),
        (2, None, 0),
        *[(3, "ISC", 301)] * 2,
    ]
    assert scan_licenses(table(spark, [])).collect() == []


def test_matches_substring_search_on_sample_documents(spark, sample_dir):
    texts = values(read_documents(spark, sample_dir), "doc_id", "text")
    expected = {
        (doc_id, name)
        for doc_id, text in texts
        for sentence, name in LICENSE_BY_SENTENCE.items()
        if sentence in text
    }
    detected_df = license_notices(spark, sample_dir).dropna(subset="license")
    assert set(values(detected_df, "doc_id", "license")) == expected
