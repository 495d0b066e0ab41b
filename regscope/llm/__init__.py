"""Operations that turn a table of raw documents into clean language-model
training data: filtering, de-duplication, decontamination, privacy, language
identification, scoring and tokenisation.

Each module holds one operation (a function over a DataFrame with its own
parameters) and the query that applies it to a folder of Parquet tables.
"""
