"""Statistical models that explain and predict demand."""
