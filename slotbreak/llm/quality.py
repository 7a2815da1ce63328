"""Quality rules whose cut-offs are certified on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotbreak.llm.common import WORD, stored

#: What each rule measures, and the cut-offs it may take; a document above the cut-off is rejected.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", (0.1, 0.2, 0.3, 0.5, 1.0, 2.0)),
    "chars_per_word": ("word_chars / n_words", (8.0, 10.0, 12.0, 15.0)),
    "duplicate_lines": ("n_dup_lines / n_lines", (0.4, 0.5, 0.6, 0.8)),
    "repeated_words": ("n_repeat_words / n_words", (0.2, 0.3, 0.4)),
}
#: All (rule, cut-off) from loose to strict, the rules side by side.
STEPS = [(rule, cut) for _, _, rule, cut in sorted((-i / len(cuts), n, rule, cut) for n, (rule, (_, cuts)) in enumerate(RULES.items()) for i, cut in enumerate(cuts))]
#: Orders in which the cut-offs are tightened, with their shares of the error: all rules together, and each rule
#: after all others, so that a rule that doesn't suit a language leaves the others in force.
ORDERS = [(0.9, STEPS), *[(0.1 / len(RULES), sorted(STEPS, key=lambda step: step[0] == last)) for last in RULES]]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    The hashes of the windows are sorted with their places; neighbours of equal hash are repeats. Each
    repeated window then adds the words up to the next one, three at most.
    """
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    hashes = F.zip_with(pairs, F.slice(words, 3, F.greatest(F.size(words), F.lit(1))), lambda p, c: F.xxhash64(p, c))
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def places(ordered: Column) -> Column:
        same = lambda x, j: (F.get(ordered, j - 1)["h"] == x["h"]) | (F.get(ordered, j + 1)["h"] == x["h"])
        return F.array_sort(F.array_compact(F.transform(ordered, lambda x, j: F.when(same(x, j), x["i"]))))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    return _let(F.sort_array(windows), lambda ordered: _let(places(ordered), covered))


def measured(docs: DataFrame) -> DataFrame:
    """Add a struct ``measures`` with the counts the rules use; null texts have no words."""
    text = F.coalesce(docs["text"], F.lit(""))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    by_line = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.withColumn("measures", F.struct(counts.alias("w"), by_line.alias("l"), symbols.cast("long").alias("n_symbols"))).withColumn(
        "measures", F.struct("measures.w.*", "measures.l.*", "measures.n_symbols"))


def base_failed() -> Column:
    """Too short, or mostly made of repeated passages."""
    return F.expr("measures.n_words < 50 OR 100 * measures.n_repeat_words > 50 * measures.n_words")


def _log_gamma(x: Column) -> Column:
    """Stirling's series at x + 10, stepped down."""
    y = x + F.lit(10.0)
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - sum((F.log(x + F.lit(float(i))) for i in range(10)), F.lit(0.0))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with n trials of probability p, for k below the mean n * p.

    The terms fall off from k downward; those beyond 40 standard deviations don't change the sum.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.sequence(F.lit(0), F.least(k, 40 * F.sqrt(n) + 40).cast("int"))
    total = F.aggregate(terms, F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")), lambda acc, i: F.struct(
        (acc["sum"] + acc["term"]).alias("sum"), (acc["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term")), lambda acc: acc["sum"])
    return top * total


def certified_cutoffs(labelled: DataFrame, risk: float, error: float) -> DataFrame:
    """(stratum, rule, cutoff): the strictest cut-offs that are proven to reject few good documents together.

    ``labelled`` has stratum, measures and quality of the hold-out. Each step of an order tightens one rule, and
    what the rules reject together up to there is tested: the step is certified if so few good documents would
    be unlikely were the true rate of false rejections above ``risk``. Later steps reject at least as much, so the
    first failure ends the order, and all its tests need only one share of ``error`` (fixed-sequence testing);
    strata and orders divide it. So with probability 1 - ``error`` the rules together reject at most the share
    ``risk`` of the good documents of every stratum. The order with the most certified steps counts; rules
    without a certified cut-off reject nothing there.
    """
    good = labelled.filter("quality = 1").filter(~base_failed()).select("stratum", "measures.*")
    first = [F.least(*[F.when(F.expr(f"{RULES[rule][0]} > {cut}D"), i) for i, (rule, cut) in enumerate(order)]).alias(f"first{o}") for o, (_, order) in enumerate(ORDERS)]
    rejected = [F.count_if(F.col(f"first{o}") <= i).alias(f"k{o}_{i}") for o in range(len(ORDERS)) for i in range(len(STEPS))]
    counts = good.select("stratum", *first).groupBy("stratum").agg(F.count("*").alias("n"), *rejected)
    tests = F.explode(F.array(*[F.struct(F.lit(o).alias("order"), F.lit(share).alias("share"), F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"), F.col(f"k{o}_{i}").alias("k"))
                                for o, (share, order) in enumerate(ORDERS) for i, (rule, cut) in enumerate(order)]))
    tested = counts.select("stratum", "n", tests.alias("t")).select("stratum", "n", "t.*")
    allowed = F.lit(error) * F.col("share") / counts.select(F.count("*")).scalar()
    passed = tested.filter(F.col("k") < F.col("n") * risk).filter(binomial_tail(F.col("k"), F.col("n"), risk) <= allowed)
    by_order = passed.groupBy("stratum", "order").agg(F.count("*").alias("steps"), F.collect_list(F.struct("rule", "cutoff")).alias("certified"))
    best = by_order.groupBy("stratum").agg(F.max_by("certified", F.struct("steps", -F.col("order"))).alias("certified"))
    return best.select("stratum", F.explode("certified").alias("c")).groupBy("stratum", "c.rule").agg(F.min("c.cutoff").alias("cutoff"))


def judged(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept`` to measured rows with a stratum: not failed by the base rules or a certified cut-off."""
    wide = cutoffs.groupBy("stratum").pivot("rule", list(RULES)).agg(F.min("cutoff"))
    limits = wide.select(F.col("stratum").alias("of_stratum"), F.struct(*RULES).alias("limits"))
    # One row per stratum with enough labelled documents, so the texts stay where they are.
    joined = rows.join(F.broadcast(limits), F.col("stratum") == F.col("of_stratum"), "left")
    rejected = F.lit(False)
    for rule, (value, _) in RULES.items():
        ratio = F.expr(" / ".join(f"measures.{x}" for x in value.split(" / ")))
        rejected = rejected | F.coalesce(ratio > F.col(f"limits.{rule}"), F.lit(False))
    return joined.withColumn("kept", F.when(base_failed(), False).otherwise(~rejected)).drop("of_stratum", "limits")


def quality_verdicts(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Return (doc_id, measures, base_failed, kept) for every row of ``docs`` (doc_id, text, lang).

    Languages are the strata, null being one of its own. ``labels`` (doc_id, quality) is the hold-out; rows
    without a label there are judged all the same. Null and empty texts fail the base rules; repeated rows
    come back repeated.
    """
    rows = stored(measured(docs.select("doc_id", "text", F.concat(F.lit("="), F.coalesce("lang", F.lit("="))).alias("stratum"))).drop("text"), "measures")
    return judged(rows, certified_cutoffs(with_labels(rows, labels), risk, error)).select("doc_id", "measures", base_failed().alias("base_failed"), "kept")


def with_labels(rows: DataFrame, labels: DataFrame, send: bool = False) -> DataFrame:
    """The labelled rows with their ``quality``; ``send`` takes the labels to the rows."""
    known = labels.select(F.col("doc_id").alias("labelled_id"), "quality").filter("quality IS NOT NULL").dropDuplicates(["labelled_id"])
    return rows.join(F.broadcast(known) if send else known, F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")


def measured_hold_out(rows: DataFrame, labels: DataFrame, most_sent: int = 1_000_000) -> DataFrame:
    """The measures of the labelled rows of ``rows`` (doc_id, text, stratum), stored.

    Up to ``most_sent`` labels are sent to the texts, so that only labelled texts are measured. More labels are joined to the
    measures of all texts. Either way no text is moved.
    """
    if labels.limit(most_sent + 1).count() <= most_sent:
        return stored(measured(with_labels(rows, labels, send=True)).drop("text"), "measures")
    return stored(with_labels(measured(rows).drop("text"), labels), "measures")


def accepted(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their own columns only."""
    stratum = F.concat(F.lit("="), F.coalesce("lang", F.lit("=")))
    hold_out = measured_hold_out(docs.select("doc_id", "text", stratum.alias("stratum")), labels)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text", stratum.alias("stratum"))
    return judged(measured(whole), certified_cutoffs(hold_out, risk, error)).filter("kept").select("row.*")
