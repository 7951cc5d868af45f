"""End-to-end jobs: each reads the tables of a data folder, runs operators and returns the
result DataFrame, writing report files where the job calls for them."""
