"""Documents that contain passages of a benchmark, also with some words replaced.

Spaced seeds find them: a mask reads some words of a short span and ignores the others, so
equal hashes survive a replaced word at an ignored place. Every position of the benchmark and
of the documents is hashed under each mask. Where hashes meet, the words around are compared
one by one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13        # words compared
EXACT = 6          # words up to which an item must be copied exactly
#: Word offsets that each mask reads, and the fewest and most words of the items that it is for. Of any
#: 13 words with two replaced, one of the first two masks reads six kept ones. Of 7 to 9 words with one
#: replaced, or 10 to 12 with two, three kept ones stand in a row.
MASKS = (((0, 1, 2, 3, 5, 6), WINDOW, None), ((0, 1, 2, 4, 7, 8), WINDOW, None),
         ((0, 1, 2), 3, WINDOW - 1), ((0, 1), 2, 2))
#: Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
BLOCK = 1_000_000  # benchmark seeds broadcast at a time, of 24 bytes each


def words(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits, and single characters of scripts without
    spaces; none for null or empty texts."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))),
                    rf"[^\p{{L}}\p{{M}}\p{{N}}]+|(?={UNSPACED})|(?<={UNSPACED})")
    return F.array_remove(found, "")


def _seeds(tokens: Column, at: Column, masks: Sequence[int], fitting: bool = False) -> Column:
    """The hash under each mask of the words from `at` on; null where the text ends before, and
    if `fitting`, where the mask isn't for texts of this length."""
    def seed(k: int) -> Column:
        mask, fewest, most = MASKS[k]
        fits = F.get(tokens, at + mask[-1]).isNotNull()
        if fitting:
            fits &= F.size(tokens).between(fewest, most or 2**31 - 1)
        return F.when(fits, F.xxhash64(F.lit(k), *(F.get(tokens, at + i) for i in mask)))
    return F.array(*(F.struct(F.lit(k).alias("mask"), seed(k).alias("seed")) for k in masks))


def _positions(tokens: Column, masks: Sequence[int]) -> Column:
    """Every index of a word at which the shortest of the masks still fits."""
    last = F.size(tokens) - min(MASKS[k][0][-1] + 1 for k in masks)
    return F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", min_share: float = 0.8) -> DataFrame:
    """(id, item, matched_words, first_word): documents with a passage of a benchmark item.

    A passage is 13 words in a row (a shorter item: all of it) of which at least `min_share`
    are equal at their places. matched_words is the best count and first_word the earliest
    place in the document. With the given `min_share`, every such passage is found. Items of 2 to
    6 words must be copied exactly; a single word is no passage. Documents are read once for each
    million benchmark positions, so no broadcast grows with the benchmark. Null texts match
    nothing; null ids and repeated rows are grouped by their id."""
    items = benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("have"))
    every = range(len(MASKS))
    seeds = (items.select("item", "have", _positions(F.col("have"), every).alias("j"))
             .select("item", "j", F.explode(_seeds(F.col("have"), F.col("j"), every, fitting=True)).alias("s"))
             .select("item", "j", "s.*").where("seed is not null"))
    counts = dict(seeds.groupBy("mask").count().collect())
    masks = sorted(counts) or every  # documents are hashed only under those that an item needs
    seeds = seeds.select("item", "j", "seed")
    blocks = sum(counts.values()) // BLOCK + 1

    tokens, i = F.col("tokens"), F.col("i")
    read = (docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("tokens"))
            .select("id", "tokens", _positions(tokens, masks).alias("i"))
            .select("id", "tokens", "i", F.explode(_seeds(tokens, i, masks)).alias("s")))
    back = WINDOW - min(MASKS[k][0][-1] + 1 for k in masks)  # a window may begin so many words before a seed
    # Each hit takes only the words around it along: with the whole text, memory would grow with its square.
    near = F.slice(tokens, F.greatest(i - back, F.lit(0)) + 1, F.lit(WINDOW + back))

    def met(block: int) -> DataFrame:
        part = seeds.where(F.pmod(F.col("seed"), F.lit(blocks)) == block) if blocks > 1 else seeds
        return (read.join(F.broadcast(part), F.col("s.seed") == F.col("seed"))
                .select("id", "item", "i", "j", near.alias("near")))

    hits = reduce(DataFrame.union, map(met, range(blocks))).join(items, "item")
    # the windows that hold the seed begin at most `back` words before it
    cut = F.least(i - back, F.lit(0))  # minus the words missing before the start of the text
    same = lambda n: F.get("have", F.col("j") - back + n) == F.get("near", n + cut)
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.lit(back)), lambda s: F.size(
        F.filter(F.sequence(s, s + WINDOW - 1), same))))
    size = F.size("have")
    needed = F.when(size <= EXACT, size).otherwise(F.ceil(F.least(size, F.lit(WINDOW)) * F.lit(min_share)))
    return (hits.select("id", "item", "i", needed.alias("needed"), best.alias("matched")).where("matched >= needed")
            .groupBy("id", "item").agg(F.max("matched").alias("matched_words"), F.min("i").alias("first_word"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "matched_words", "first_word"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The documents without a benchmark passage, columns as they are. Null ids stay."""
    found = find_passages(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(*docs.columns)
