"""Spelling variants: words of a corpus that differ by one letter, grouped under the commonest form.

One inserted, deleted or replaced letter changes a word's multiset of letters,
seen as a binary vector, in at most two places.  The letters are dealt into
``PARTS`` parts.  Whatever two places differ, they lie in at most two parts, so
near words agree in all letters of some choice of the others.  Each choice gives
an exact signature; equal signatures meet in an equi-join, and the edit distance
of the words decides.

A signature also carries the half of the word, at its start or end, that one
edit leaves alone.  So words made of few different letters do not all meet.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.session import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"A-Za-zÀ-ÿ"
PARTS = 4
# Latin letters, common ones first, so that dealing them out gives parts of similar weight.
BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))


def word_counts(docs: DataFrame, least_length: int = 7, least_count: int = 2, drop_every: int = 31, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n): words of at least ``least_length`` letters found ``least_count`` times or more.

    A word is a maximal run of Latin letters with A-Z in lower case.  From one
    in ``drop_every`` of the pairs of document and word, picked by their hash,
    one letter is taken out: slips that show how well variants are found.
    0 takes out none.
    """
    run = F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0)))
    words = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), run.alias("run")).select("id", F.translate("run", UPPER, LOWER).alias("word"))
    if drop_every:
        h = F.crc32(F.concat_ws(":", "id", "word").cast("binary"))
        at = (h % F.length("word")).cast("int")
        cut = F.concat(F.expr("left(word, at)"), F.expr("substr(word, at + 2)"))
        words = words.withColumns({"h": h, "at": at}).select(F.when(F.col("h") % drop_every == 0, cut).otherwise(F.col("word")).alias("word"))
        words = words.where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def choices(word: Column) -> Column:
    """A word's letters in order, without those of two parts, for every choice of two."""
    letters = F.array_join(F.sort_array(F.split(word, "")), "")
    parts = [BY_FREQUENCY[i::PARTS] for i in range(PARTS)]
    return F.array(*[F.concat(F.lit(f"{i}{j}"), F.translate(letters, parts[i] + parts[j], "")) for i, j in combinations(range(PARTS), 2)])


def halves(word: Column) -> Column:
    """The starts and ends of a word of which one edit leaves one alone.

    The shorter of two near words has this word's length or one letter less.
    """
    def both(n: Column) -> list[Column]:
        return [F.concat(F.lit("<"), word.substr(F.lit(1), n)), F.concat(F.lit(">"), word.substr(F.length(word) - n + 1, n))]

    return F.array_distinct(F.array(*[h for less in (0, 1) for h in both(F.floor((F.length(word) - less) / 2).cast("int"))]))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every ordered pair of words that are one edit apart, once."""
    held = F.expr("aggregate(split(word, ''), 0L, (bits, c) -> bits | shiftleft(1L, ascii(c) % 64))")
    words = words.select("word", "n", held.alias("held"), choices(F.col("word")).alias("choices"), halves(F.col("word")).alias("halves"))
    each = F.flatten(F.transform("choices", lambda c: F.transform("halves", lambda h: F.xxhash64(c, h))))
    signed = words.select("word", "n", "held", F.explode(each).alias("s"))
    a, b = signed.alias("a"), signed.alias("b")
    # Which letters the words hold tells most chance meetings apart before their edit distance is computed.
    alike = F.bit_count(F.col("a.held").bitwiseXOR(F.col("b.held"))) <= 2
    near = (F.col("a.s") == F.col("b.s")) & alike & (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    # The words' small size says nothing about their many signatures, so neither side may be broadcast.
    pairs = a.join(b.hint("merge"), near).select(F.struct("a.word", "a.n").alias("x"), F.struct("b.word", "b.n").alias("y")).distinct()
    both = F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"))))
    return pairs.select(both.alias("p")).select("p.x.word", "p.x.n", F.col("p.y.word").alias("other"), F.col("p.y.n").alias("other_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: where following ``form`` from word to word ends.

    Each form is ``ratio`` times commoner than its word, so a chain is no longer
    than the number of digits of the largest count, and each pass doubles what
    is followed.
    """
    most = forms.where("form is not null").agg(F.max("form_n")).first()[0] or 0
    linked = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(len(str(most)).bit_length()):
        onward = linked.select(F.col("word").alias("root"), F.col("root").alias("next"))
        linked = linked.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(linked, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, ratio: int = 10, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Every word with the commonest word one edit away, if that is ``ratio`` times as common.

    One row per word of ``word_counts``, which takes ``options``: ``word``, its
    ``form`` or null, the ``root`` that forms lead to (the word itself without
    one), ``n``, ``n_near`` words one edit away and ``form_n``.  Of equally
    common words the first in code-point order is the form.  Null texts have no
    words; repeated rows count as often as they stand there; a null id counts as
    an empty one.  Intermediate tables go to the shared folder.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "spelling")
    word_counts(docs, id_col=id_col, text_col=text_col, **options).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    taken = -F.col("best.less") >= ratio * F.col("n")
    words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(taken, F.col("best.word")).alias("form"),
        F.when(taken, -F.col("best.less")).alias("form_n")).write.parquet(f"{folder}/forms")
    return with_roots(spark.read.parquet(f"{folder}/forms")).select("word", "form", "root", "n", "n_near", "form_n")
