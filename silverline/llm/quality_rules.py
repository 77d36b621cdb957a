"""Quality rules: per-document counts, and removal of lines that a host repeats over many documents.

All of it is DataFrame expressions. Texts are read whole; common lines are found by their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import BLANKS, let, saved
from silverline.plans.tables import table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # of words in three-word windows that occur twice or more in the text
MAX_TEXTS_PER_HOST = 100  # a line in more different texts of one host is boilerplate, however large the host
MIN_TEXTS_PER_HOST = 30  # a line in no more different texts of one host never is
MAX_HOST_PERCENT = 5  # between the two, a line in a larger share of the host's different texts is
MIN_OWN_PERCENT = 50  # of a document's line characters that must remain once boilerplate is gone


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice."""
    hashes = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = let(ranked, lambda r: F.filter(r, lambda w, i: F.coalesce(
            (F.get(r, i - 1)["hash"] == w["hash"]), F.lit(False)) | F.coalesce(F.get(r, i + 1)["hash"] == w["hash"], F.lit(False))))
        starts = F.sort_array(F.transform(again, lambda w: w["at"]))
        fresh = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(3), at - F.coalesce(F.get(s, i - 1), at - 3))))
        return F.aggregate(fresh, F.lit(0), lambda total, n: total + n)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_counts(text: Column) -> Column:
    """A struct of counts over a whole text; a null text counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``, words in repeated three-word windows.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{BLANKS}]"))
    return let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def _all_normal_lines(text: Column) -> Column:
    """Every line of a text, in order: lower case, digits as 0, blanks trimmed."""
    folded = F.regexp_replace(F.lower(text), "[0-9]", "0")
    return F.transform(F.split(folded, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")))


def _normal_lines(text: Column) -> Column:
    """The distinct normal lines with a word."""
    return F.array_distinct(F.filter(_all_normal_lines(text), lambda line: line != ""))


def _without_lines(text: Column, common: Column) -> Column:
    """The text without the lines whose normal form has a hash in ``common``; the other lines keep their order and form."""
    own = let(_all_normal_lines(text), lambda normal: F.filter(
        F.split(text, "\n", -1), lambda line, i: ~F.array_contains(common, F.xxhash64(F.get(normal, i)))))
    return F.when(common.isNull(), text).otherwise(F.array_join(own, "\n"))


def boilerplate(docs: DataFrame, max_texts: int = MAX_TEXTS_PER_HOST) -> DataFrame:
    """The lines of each text that its host repeats: ``host_key, text_key, line_chars, common_chars, common_lines``.

    A line is common when more than ``max_texts`` different texts of the same ``source`` hold it, or more than
    ``MIN_TEXTS_PER_HOST`` that are over ``MAX_HOST_PERCENT`` of the host's texts. Exact copies of a text count once. The text with the smallest doc_id keeps a common line, so the line's content isn't lost everywhere.
    Only texts with a common line to remove are returned; ``common_lines`` holds the hashes of those lines.
    """
    own = F.transform(_normal_lines(F.col("text")), lambda line: F.struct(F.xxhash64(line).alias("line_key"), F.char_length(line).alias("chars")))
    # Copies of a text are merged while its lines are still one value; line by line, each would be shuffled with the text's keys.
    texts = (docs.where(F.col("text").rlike(f"[^{BLANKS}]"))
             .select("doc_id", _host_key().alias("host_key"), _text_key().alias("text_key"), own.alias("own"))
             .groupBy("host_key", "text_key").agg(F.min("doc_id").alias("doc_id"), F.any_value("own").alias("own")))
    line_chars = F.aggregate("own", F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    texts = saved(texts.withColumn("line_chars", line_chars), "host-texts")
    lines = texts.select("host_key", "text_key", "doc_id", "line_chars", F.inline("own"))
    hosts = texts.groupBy("host_key").agg(F.count("*").alias("host_texts"))
    common = (lines.groupBy("host_key", "line_key")
              .agg(F.count("*").alias("texts"), F.min(F.struct("doc_id", "text_key"))["text_key"].alias("first_text"))
              .where(F.col("texts") > min(MIN_TEXTS_PER_HOST, max_texts)).join(hosts, "host_key")
              .where((F.col("texts") > max_texts) | (100 * F.col("texts") > MAX_HOST_PERCENT * F.col("host_texts"))))
    # Once written, their size is known, and Spark needn't shuffle all lines to find the few common ones.
    common = saved(common.select("host_key", "line_key", "first_text"), "common-lines")
    return (lines.join(common, ["host_key", "line_key"]).where("text_key <> first_text")
            .groupBy("host_key", "text_key").agg(F.max("line_chars").alias("line_chars"), F.sum("chars").alias("common_chars"),
                                                 F.collect_list("line_key").alias("common_lines")))


def _host_key() -> Column:
    return F.xxhash64(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))


def _text_key() -> Column:
    return F.xxhash64("text")


def _fails(counts: Column) -> Column:
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))


def _depleted() -> Column:
    return 100 * (F.col("line_chars") - F.col("common_chars")) < MIN_OWN_PERCENT * F.col("line_chars")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns; ``text`` is without the host's common lines."""
    marked = docs.select(F.struct("*").alias("row"), _host_key().alias("host_key"), _text_key().alias("text_key"))
    return (marked.where(~_fails(text_counts(F.col("row.text"))))
            .join(boilerplate(docs), ["host_key", "text_key"], "left").where(~F.coalesce(_depleted(), F.lit(False)))
            .select(F.col("row").withField("text", _without_lines(F.col("row.text"), F.col("common_lines"))).alias("row"))
            .select("row.*"))


def judge(docs: DataFrame) -> DataFrame:
    """Apply the rules to ``doc_id, text, source``: a row per input row with its counts, verdict and remaining text.

    ``base_failed``: fewer than 50 words, or over half of the words repeated. ``kept``: passed that, and lines that the
    host does not repeat make up at least half of it. ``text`` is without the host's common lines; the counts are those of
    the whole text. A null text is empty and fails; a null source is a host of its own. Equal rows get equal verdicts.
    Other columns are ignored.
    """
    counted = docs.select("doc_id", "text", _host_key().alias("host_key"), _text_key().alias("text_key"),
                          text_counts(F.col("text")).alias("counts"))
    failed = _fails(F.col("counts"))
    return (counted.join(boilerplate(docs), ["host_key", "text_key"], "left")
            .select("doc_id", "counts.*", failed.alias("base_failed"),
                    (~failed & ~F.coalesce(_depleted(), F.lit(False))).alias("kept"),
                    F.coalesce("common_chars", F.lit(0)).cast("long").alias("common_line_chars"),
                    _without_lines(F.col("text"), F.col("common_lines")).alias("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, verdict and remaining text of the quality rules for every row of ``documents``."""
    return judge(table(spark, tables_dir, "documents"))
