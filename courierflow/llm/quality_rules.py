"""Quality rules whose cutoff is certified on labelled documents.

Each text gets counts of words, symbols, repeated lines and repeated phrases. Their largest share
of the text is its junk share. Per stratum, labelled good documents test a ladder of cutoffs from
the mildest to the strictest: a cutoff is certified while an exact binomial test rejects that it
turns away more than the allowed share of good documents. Cutoffs after the first failure aren't
tried, so the ladder needs no correction of its own, and the error level is divided by the number
of strata. Of the certified cutoffs, the one that best separates labelled good from bad documents
is used. A stratum without one keeps all its documents but those that fail the base rules.

Everything here is DataFrame expressions; texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.tables import WHITE_SPACE, bind
from courierflow.operators.lineage import cut_lineage

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Least number of words, and most words of a hundred in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Cutoffs tried on the junk share, mildest first.
LADDER = [round(1 - k / 20, 2) for k in range(20)]
#: Allowed share of good documents turned away per stratum, and the chance that any stratum exceeds it.
RISK, ERROR = 0.05, 0.05


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words stand in a ``window``-word sequence that the text holds twice or more."""
    # Chained 64-bit hashes of the windows with their places, sorted so that equal windows meet.
    grams = F.slice(F.transform(words, lambda word, i: F.struct(
        F.xxhash64(word, *(F.get(words, i + k) for k in range(1, window))).alias("hash"), i.alias("at"))),
        1, F.greatest(F.size(words) - (window - 1), F.lit(0)))

    def places(ordered: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(ordered, lambda g, i: (g["hash"] == F.get(ordered, i - 1)["hash"])
                     | (g["hash"] == F.get(ordered, i + 1)["hash"])), lambda g: g["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda a, i: F.coalesce(F.least(F.get(at, i + 1) - a, F.lit(window)), F.lit(window))),
                           F.lit(0), lambda total, n: total + n)

    return bind(F.sort_array(grams), lambda ordered: bind(places(ordered), covered))


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` for a whole text; all 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "")
    return F.struct(
        bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("repeated"))).alias("w"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def with_counts(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """``keep`` beside the columns of ``COUNTS``, ``junk`` (0 to 1) and ``base_failed``."""
    counted = docs.select(*keep, text_counts(F.col("text")).alias("counts"))
    counts = F.col("counts")
    named = counted.select(*(c for c in counted.columns if c != "counts"), counts["w"]["n"].alias("n_words"),
                           counts["word_chars"].alias("word_chars"), counts["n_symbols"].alias("n_symbols"),
                           counts["n_dup_lines"].alias("n_dup_lines"), counts["w"]["repeated"].alias("n_repeat_words"))
    words = F.greatest("n_words", F.lit(1))
    return named.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                            | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
                            ).withColumn("junk", F.least(F.lit(1.0), F.greatest(F.col("n_symbols") / words,
                                                                               F.col("n_repeat_words") / words,
                                                                               10 * F.col("n_dup_lines") / words)))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, exact to 20 and by Stirling's series (error below 1e-10) beyond."""
    x = n.cast("double")
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(
        x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5))))


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Chance of at most ``k`` successes in ``n`` trials of chance ``share``; 1 from the mean upwards.

    The sum starts at its largest term and goes down until terms no longer count.
    """
    last = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(share) + (n - k) * math.log(1 - share))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * share) + 60)).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), terms), F.struct(last.alias("term"), F.lit(0.0).alias("sum")),
        lambda s, j: F.struct((s["term"] * (k - j) / (n - k + j + 1) * ((1 - share) / share)).alias("term"),
                              (s["sum"] + s["term"]).alias("sum")),
        lambda s: s["sum"])
    return F.when(k >= n * share, F.lit(1.0)).otherwise(total)


def certified_cutoffs(counted: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum`` and ``cutoff``: documents with at least that junk share are turned away.

    ``counted`` has ``doc_id``, ``stratum``, ``junk`` and ``base_failed``; ``labels`` has ``doc_id``
    and ``quality`` (1: good). All labelled documents that pass the base rules are the holdout.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    held = (counted.where(~F.col("base_failed")).join(known, "doc_id")
            .groupBy("stratum", F.floor(F.col("junk") * 20 + 1e-9).alias("step"))
            .agg(F.sum((F.col("quality") == 1).cast("long")).alias("good"), F.sum((F.col("quality") == 0).cast("long")).alias("bad")))
    strata = held.groupBy("stratum").agg(F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"))
    ladder = strata.withColumn("cutoff", F.explode(F.array(*map(F.lit, LADDER))))
    rung = F.round(F.col("cutoff") * 20)
    met = (ladder.join(held, "stratum").groupBy("stratum", "cutoff", "n_good", "n_bad")
           .agg(F.sum(F.when(F.col("step") >= rung, F.col("good")).otherwise(0)).alias("lost"),
                F.sum(F.when(F.col("step") >= rung, F.col("bad")).otherwise(0)).alias("caught")))
    several = strata.agg(F.count("*").alias("n_strata"))
    tested = met.crossJoin(F.broadcast(several)).withColumn(  # one row
        "failed", (binomial_tail(F.col("lost"), F.col("n_good"), risk) > error / F.col("n_strata")).cast("int"))
    milder = Window.partitionBy("stratum").orderBy(F.desc("cutoff"))
    gain = F.col("caught") / F.greatest("n_bad", F.lit(1)) - F.col("lost") / F.greatest("n_good", F.lit(1))
    return (tested.withColumn("failures", F.sum("failed").over(milder)).where("failures = 0 and caught > 0")
            .groupBy("stratum").agg(F.max_by("cutoff", F.struct(gain, F.col("cutoff"))).alias("cutoff")))


def judge(docs: DataFrame, labels: DataFrame, keep: list[str], risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Columns ``row`` (a struct of the ``keep`` columns), ``COUNTS``, ``base_failed`` and ``kept``.

    The stratum is ``lang``; a null one is a stratum of its own. Null and empty texts have no words
    and fail the base rules. Repeated rows are judged alike. Other columns of ``docs`` may have any name.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")
    counted = cut_lineage(with_counts(docs, [row, F.col("doc_id"), F.coalesce("lang", F.lit("")).alias("stratum")]))
    # Written first, so that the join knows its size and can leave the documents where they are.
    cutoffs = cut_lineage(certified_cutoffs(counted.select("doc_id", "stratum", "junk", "base_failed"), labels, risk, error))
    junk = F.coalesce(F.col("junk") >= F.col("cutoff"), F.lit(False))
    return (counted.join(cutoffs, "stratum", "left")
            .select("row", *COUNTS, "base_failed", (~F.col("base_failed") & ~junk).alias("kept")))
