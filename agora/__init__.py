"""agora: forum analytics on Spark.

Jobs over the tables of a question-and-answer forum (users, questions,
replies, follows, likes and pending write batches), written with the
DataFrame API for large tables with hot keys. `agora.plans` has one job per
analysis taking (spark, folder); `agora.operators` holds the DataFrame-level
building blocks; `agora.sources` reads and writes tables; `agora.streaming`
runs the incremental jobs.
"""
