"""Quality rules learned from labelled documents as an ordered decision list.

A rule is a conjunction of thresholds on measures of the text, such as "symbols
per word > 0.4 and words > 12". Sequential covering learns one rule after the
other: a rule grows by the threshold that separates the rejected from the kept
rows best, is cut back on rows held out from growing, and the rows it covers are
set aside. The list becomes one conditional Spark expression, so applying it
costs no more than computing the measures.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

from .tables import stored

_SPACE = r"[\x20\x09-\x0D]"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]

#: Hashes of a text's five-word windows are compared first; only a text in which one
#: repeats has them sorted with their positions, and the words they cover counted.
_REPEATED = """
    get(transform(array(transform(if(size(words) < 5, array(), sequence(4, size(words) - 1)), i ->
        xxhash64(words[i - 4], words[i - 3], words[i - 2], words[i - 1], words[i]))), h ->
    if(size(array_distinct(h)) = size(h), 0L,
        get(transform(array(sort_array(transform(h, (x, i) -> struct(x, i)))), s ->
        get(transform(array(sort_array(transform(
            filter(sequence(0, size(s) - 1), j -> coalesce(s[j].x = get(s, j - 1).x, false)
                                               or coalesce(s[j].x = get(s, j + 1).x, false)),
            j -> s[j].i))), p ->
        aggregate(transform(p, (x, k) -> least(5, coalesce(get(p, k + 1) - x, 5))), 0L, (t, x) -> t + x)), 0)), 0))), 0)
"""


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``counts`` of what the rules look at, over the whole text.

    ``n_words`` (runs of characters other than ASCII white space), ``word_chars``
    (characters in them), ``n_symbols`` (``# * $ % & | < >``), ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in five-word
    windows that occur twice or more), ``n_capitals`` and ``n_marks`` (``!`` and
    ``?``). All are 0 for a null text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{_SPACE}+"))
    signs = F.regexp_replace(text, r"[^#*$%&|<>!?\p{Lu}]+", "")
    counts = F.expr(f"""
        get(transform(array(named_struct('signs', signs, 'words', words, 'lines',
            filter(split(text, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]'))), d -> named_struct(
            'n_words', cast(size(d.words) as bigint),
            'word_chars', cast(length(array_join(d.words, '')) as bigint),
            'n_symbols', cast(regexp_count(d.signs, '[#*$%&|<>]') as bigint),
            'n_dup_lines', cast(size(d.lines) - size(array_distinct(d.lines)) as bigint),
            'n_repeat_words', {_REPEATED.replace('words', 'd.words')},
            'n_capitals', cast(regexp_count(d.signs, '\\\\p{{Lu}}') as bigint),
            'n_marks', cast(regexp_count(d.signs, '[!?]') as bigint))), 0)""")
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        text.alias("text"), words.alias("words"), signs.alias("signs"))
    # As a generated column the counts are computed once a row: filters on them stay above.
    return inner.select("row.*", F.explode(F.array(counts)).alias("counts"))


def base_failed(counts: Column) -> Column:
    """Fewer than ten words, or more than a fifth of the words in repeated passages."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def measures(counts: Column) -> dict[str, Column]:
    """What a rule can put a threshold on."""
    words = F.greatest(counts["n_words"], F.lit(1))
    return {"words": counts["n_words"].cast("double")} | {
        f"{name} per word": counts[column] / words for name, column in [
            ("characters", "word_chars"), ("symbols", "n_symbols"), ("repeated lines", "n_dup_lines"),
            ("repeated words", "n_repeat_words"), ("capitals", "n_capitals"), ("marks", "n_marks")]}


@dataclass(frozen=True)
class Threshold:
    measure: str
    above: bool
    value: float

    def holds(self, columns: dict[str, Column]) -> Column:
        column = columns[self.measure]
        return column > self.value if self.above else column <= self.value

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


def rule_holds(rule: Rule, columns: dict[str, Column]) -> Column:
    result = F.lit(True)
    for threshold in rule:
        result &= threshold.holds(columns)
    return result


def decision_list(rules: list[Rule], columns: dict[str, Column]) -> Column:
    """The first rule that holds, in words; null if none does."""
    result = F.lit(None).cast("string")
    for rule in reversed(rules):
        result = F.when(rule_holds(rule, columns), F.lit(" and ".join(map(str, rule)))).otherwise(result)
    return result


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Measures of up to ``most`` labelled documents, chosen by a hash of their id.

    The chosen ids and labels are broadcast; ``most`` bounds their size.
    """
    chosen = labels.where("quality is not null and doc_id is not null") \
        .groupBy("doc_id").agg(F.min("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = measured(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return rows.where(~base_failed(F.col("counts"))).select(
        (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0).alias("grow"),
        *[value.alias(name) for name, value in measures(F.col("counts")).items()])


def learn_rules(sample: DataFrame, most_rules: int = 12, most_thresholds: int = 3, bins: int = 64,
                precision: float = 0.95, least: int = 5) -> list[Rule]:
    """Learn the rules that pick out the rows marked ``bad``.

    ``sample`` has the booleans ``bad`` and ``grow`` (false: held out for pruning)
    and one double column per measure. A rule is accepted while at least
    ``precision`` of the rows it covers are bad and it covers ``least`` of them.
    Every step aggregates the sample into one count per measure, bin and label.
    """
    names = [c for c in sample.columns if c not in ("bad", "grow")]
    if sample.isEmpty():
        return []
    cuts = sample.where("bad").agg(*[F.percentile_approx(f"`{c}`", [i / bins for i in range(bins + 1)], 10000).alias(c)
                                     for c in names]).first()
    other = sample.where("not bad").agg(*[F.percentile_approx(
        f"`{c}`", [i / bins for i in range(bins + 1)], 10000).alias(c) for c in names]).first()
    values = {c: sorted({*(cuts[c] or []), *(other[c] or [])}) for c in names}
    edges = {c: [(a + b) / 2 for a, b in zip(v, v[1:])] for c, v in values.items()}  # as far from either side
    columns = {c: F.col(f"`{c}`") for c in names}

    def candidates(rows: DataFrame) -> list[tuple[int, int, Threshold]]:
        """Bad and good rows on either side of every threshold."""
        at = F.array(*[F.struct(F.lit(c).alias("measure"), below(edges[c], columns[c]).alias("bin")) for c in names])
        found = rows.select("bad", F.explode(at).alias("at")).groupBy("at.measure", "at.bin") \
            .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
        result = []
        for c in names:
            counted = {r.bin: (r.bad, r.good) for r in found if r.measure == c}
            total = [sum(x[k] for x in counted.values()) for k in (0, 1)]
            bad = good = 0
            for k, edge in enumerate(edges[c]):
                bad, good = bad + counted.get(k, (0, 0))[0], good + counted.get(k, (0, 0))[1]
                result += [(bad, good, Threshold(c, False, edge)),
                           (total[0] - bad, total[1] - good, Threshold(c, True, edge))]
        return result

    def below(values: list[float], column: Column) -> Column:
        return F.size(F.filter(F.lit(values), lambda value: value < column))

    def gain(bad: int, good: int, before: float) -> float:
        return bad * (log2(bad / (bad + good)) - before) if bad else 0.0

    def pruned(rule: Rule, rows: DataFrame) -> tuple[Rule, int, int]:
        """The shortest beginning of the rule with the best balance on held-out rows."""
        parts = [rule[:k + 1] for k in range(len(rule))]
        row = rows.agg(*[F.count_if(rule_holds(p, columns) & F.col("bad") if bad else
                                    rule_holds(p, columns) & ~F.col("bad"))
                         for p in parts for bad in (True, False)]).first()
        scored = [((row[2 * k] - row[2 * k + 1]) / max(row[2 * k] + row[2 * k + 1], 1), -k) for k in range(len(parts))]
        k = -max(scored)[1]
        return parts[k], row[2 * k], row[2 * k + 1]

    rules: list[Rule] = []
    while len(rules) < most_rules:
        left = sample.where(~F.coalesce(F.greatest(*[rule_holds(r, columns) for r in rules], F.lit(False)),
                                        F.lit(False))) if rules else sample
        rule, covered = (), left.where("grow")
        while len(rule) < most_thresholds:
            options = candidates(covered)
            if not options:  # all rows measure the same
                break
            bad, good = (options[0][k] + options[1][k] for k in (0, 1))
            if not bad or not good:
                break
            before = log2(bad / (bad + good))
            # Of thresholds that tell equally well, the one that covers least spares most.
            best = max(options, key=lambda o: (round(gain(o[0], o[1], before), 6), -o[0] - o[1], str(o[2])))
            if gain(best[0], best[1], before) <= 0:
                break
            rule += (best[2],)
            covered = covered.where(best[2].holds(columns))
        if not rule:
            break
        rule, bad, good = pruned(rule, left.where("not grow"))
        if bad < least or bad < precision * (bad + good):
            break
        rules.append(rule)
    return rules


def judged(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """``docs`` with ``counts``, ``base_failed``, ``rule`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (0: reject). At most ``most_labels``
    labelled rows train the rules; every document is judged. ``rule`` names the
    rule that rejects a document. A null or wordless text fails the base rule.
    Without labels only the base rule rejects. Repeated rows are judged alike.
    """
    rules = learn_rules(stored(labelled_sample(docs, labels, most_labels), "quality-sample"))
    rows = measured(docs)
    failed = base_failed(F.col("counts"))
    return rows.withColumn("base_failed", failed) \
        .withColumn("rule", F.when(~failed, decision_list(rules, measures(F.col("counts"))))) \
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its measures and the verdict of the learned quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = judged(docs, read_table(spark, tables_dir, "labels"))
    return rows.select("doc_id", *[F.col("counts")[c].alias(c) for c in _COUNTS], "base_failed", "rule", "kept")
