"""sentvault: a sentence store built from Spark DataFrame operations.

Text is cut into lines and sentences, numbered per document in reading
order, kept in a bucketed Parquet store keyed by (filename, linenum), and
looked up one sentence, one range or one whole document at a time, or as
whole batches of requests.
"""
