"""Quality rules for documents, with a second verdict on the host that they come from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.storage import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8             # words that make up a repeated passage
MIN_WORDS = 20
MAX_REPEATED = 30      # percent of words in repeated passages
MAX_HOST_FAILURE = 0.5  # share of failing documents from which on a host is distrusted


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text.

    Words are parted by ASCII white space. word_chars counts code points in words, n_symbols
    the characters #*$%&|<>, n_dup_lines lines with a word that equal an earlier line, and
    n_repeat_words the words covered by 8-word windows that occur more than once."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    blanks = len(data) - len(data.translate(None, WHITE_SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))

    seen: set[bytes] = set()
    repeated_lines = 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(WHITE_SPACE):
            seen.add(line)

    first: dict[tuple, int] = {}
    again: list[int] = []
    for at, window in enumerate(zip(*(words[i:] for i in range(WINDOW)))):
        before = first.setdefault(window, at)
        if before != at:
            again += (before, at)
    covered, end = 0, 0
    for at in sorted(set(again)):
        covered += at + WINDOW - max(at, end)
        end = at + WINDOW
    return len(words), len(text) - blanks, symbols, repeated_lines, covered


def rules(text: Column) -> Column:
    """The measures of a text column, and whether a text fails by itself (base_failed): under 20
    words, or over 30 % of its words in repeated passages."""
    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, base_failed boolean")
    def measured(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([measure(t) for t in texts], columns=[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
        found["base_failed"] = (found.n_words < MIN_WORDS) | (
            100 * found.n_repeat_words > MAX_REPEATED * found.n_words)
        return found
    return measured(text)


def host_verdicts(judged: DataFrame, host_col: str, failed: str,
                  max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """(host, failure_rate, host_failed) from one boolean outcome for each document.

    Rates are shrunk towards the corpus: a beta prior is fitted to the hosts' rates by their
    mean and variance, so that a host with few documents needs more than a few failures to be
    distrusted. Null hosts get no verdict."""
    hosts = (judged.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host"))
             .agg(F.count("*").alias("n"), F.count_if(F.col(failed)).alias("bad")))
    pages = F.sum("n")
    prior = hosts.agg((F.sum("bad") / pages).alias("mean"), (F.count("*") / pages).alias("thin"),
                      (F.sum(F.col("bad") * F.col("bad") / F.col("n")) / pages).alias("square"))
    # of the rates' variance, what chance within hosts doesn't explain lies between hosts
    spread = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("square") - F.col("mean") * F.col("mean") - spread * F.col("thin"), spread / 1000)
    prior = prior.select("mean", F.when(spread > 0, F.greatest(spread / between - 1, F.lit(1.0)))
                         .otherwise(1.0).alias("weight"))
    shrunk = (F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return (hosts.crossJoin(F.broadcast(prior))  # one row
            .select("host", shrunk.alias("failure_rate"), (shrunk > max_failure).alias("host_failed")))


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source",
          max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """`docs` with `rules` (see `rules`) and `kept`: no rule failed and the host is trusted.

    Null and empty texts have no words and fail. Documents without a host are judged by their
    text alone. Every row is judged by itself, repeated ones too. Columns of `docs` named
    rules or kept are replaced."""
    outcomes = docs.select(F.col(host_col).alias("host"),
                           rules(F.col(text_col)).getField("base_failed").alias("failed"))
    distrusted = stored(host_verdicts(outcomes, "host", "failed", max_failure).where("host_failed")
                        .select(F.col("host").alias("__host")), "distrusted-hosts")
    return (docs.withColumn("rules", rules(F.col(text_col)))
            .join(distrusted, F.col(host_col) == F.col("__host"), "left")
            .withColumn("kept", ~F.col("rules.base_failed") & F.col("__host").isNull())
            .drop("__host"))


def good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                   max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The documents that `judge` keeps, with their own columns alone."""
    rows = docs.select(F.struct("*").alias("doc"))  # so that no name can clash
    return (judge(rows, f"doc.`{text_col}`", f"doc.`{host_col}`", max_failure)
            .where("kept").select("doc.*"))
