"""Made-up documents with the odd rows that every corpus job must accept."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score string, node long, batch long"

PROSE = [
    "The old harbour was quiet when the boats came back with their nets full of silver fish and the gulls behind them.",
    "Nobody in the village could say who had built the bridge or why it ended in the middle of the wide brown river.",
    "She kept a notebook of every storm since her childhood and read from it whenever the wind began to turn north.",
    "A small engine stood behind the mill where children used to play until the flood carried half of it away at night.",
]


def documents(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    """One row per text; the last columns clash with names the jobs use."""
    rows = [(first_id + i, t, "en", f"s{i % 3}", None, i, "x", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null and empty texts, blanks, long texts, repeated rows and ids, nulls in every column."""
    long_text = " ".join(f"{PROSE[i % 4]} {i}" for i in range(3000))
    rows = [
        (1, PROSE[0] * 4, "en", "a", 1, 1, "x", 1, 1),
        (1, PROSE[0] * 4, "en", "a", 1, 1, "x", 1, 1),
        (2, None, None, None, None, None, None, None, None),
        (3, "", "en", "b", 0, 0, "", 0, 0),
        (4, " \t\n\x0b\x0c\r ", "en", "b", 0, 0, "", 0, 0),
        (5, long_text, "en", "b", 0, 0, "", 0, 0),
        (6, "a" * 300_000, "en", None, 0, 0, "", 0, 0),
        (7, "1" * 300_000, None, "c", 0, 0, "", 0, 0),
        (8, "Ünï \u3000 日本語 \U0001f600 e\u0301 \x85 <|endoftext|> don't", "xx", "c", 0, 0, "", 0, 0),
        (None, PROSE[1] * 5, "en", "a", 0, 0, "", 0, 0),
        (9, PROSE[1] * 5, "en", "a", 0, 0, "", 0, 0),
        (9, PROSE[2] * 5, "en", "a", 0, 0, "", 0, 0),
    ]
    return spark.createDataFrame(rows, SCHEMA)
