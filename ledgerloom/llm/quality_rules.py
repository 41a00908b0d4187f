"""Text statistics, and an ordered list of learned rules that rejects low-quality texts.

Everything here is built-in column functions.  Rules are learned by sequential
covering: a conjunction of thresholds grows by the one that gains most, is cut
back to its best beginning on rows held out for that, and the rows it covers
leave before the next rule grows.  The list reads as one CASE expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import Scratch

GAPS = "\\\\x20\\\\x09-\\\\x0D"  # inside an SQL string
WINDOW = 5
CUTS = 40  # thresholds tried per statistic, at even shares of the labelled rows
LONGEST_RULE, MOST_RULES = 3, 16
LEAST_PRECISION = 0.9  # share of low-quality texts among those a rule rejects, on held-out rows

# Statistics that rules may use, each from the columns of text_statistics.
MEASURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "capital_share": "n_capitals / word_chars",
    "exclamations_per_word": "n_exclamations / n_words",
    "digit_share": "n_digits / word_chars",
    "words_per_line": "n_words / n_lines",
    "words": "cast(n_words as double)",
}


def _without(characters: str) -> str:
    return f"char_length(text) - char_length(translate(text, '{characters}', ''))"


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over every whole text, one row per input row.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words inside a run of ``WINDOW`` words that the text
    has twice or more; ``n_lines`` with a word; ``n_capitals`` A-Z;
    ``n_exclamations``; ``n_digits``.  A null text counts as empty.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumns(
        {
            "words": F.expr(f"filter(split(text, '[{GAPS}]+'), w -> w != '')"),
            "lines": F.expr(f"transform(filter(split(text, '\\n'), l -> l rlike '[^{GAPS}]'), l -> xxhash64(l))"),
        }
    )
    window = ", ".join(f"get(words, i + {k})" for k in range(WINDOW))
    runs = f"if(size(words) < {WINDOW}, array(), transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({window})))"
    texts = texts.withColumn("runs", F.expr(runs))
    # Most texts repeat no run; only the others are sorted, by run and position.
    texts = texts.withColumn("runs", F.expr("if(size(array_distinct(runs)) < size(runs), sort_array(transform(runs, (r, i) -> struct(r, i))), null)"))
    again = "filter(runs, (r, k) -> coalesce(r.r = get(runs, k - 1).r, false) or coalesce(r.r = get(runs, k + 1).r, false))"
    texts = texts.withColumn("at", F.expr(f"sort_array(transform({again}, r -> r.i))"))
    covered = f"aggregate(transform(at, (p, k) -> least({WINDOW}, coalesce(get(at, k + 1) - p, {WINDOW}))), 0L, (a, x) -> a + x)"
    counts = {
        "n_words": "size(words)",
        "word_chars": "char_length(translate(text, ' \\t\\n\\u000b\\u000c\\r', ''))",
        "n_symbols": _without("#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"coalesce({covered}, 0L)",
        "n_lines": "size(lines)",
        "n_capitals": _without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_exclamations": _without("!"),
        "n_digits": _without("0123456789"),
    }
    return texts.select(F.col("id").alias(id_col), *(F.expr(e).cast("bigint").alias(c) for c, e in counts.items()))


def _measured(stats: DataFrame) -> DataFrame:
    return stats.withColumns({name: F.coalesce(F.expr(f"try_divide({e.replace(' / ', ', ')})" if " / " in e else e), F.lit(0.0)) for name, e in MEASURES.items()})


def learn_rules(stats: DataFrame, scratch: Scratch, good_col: str = "good") -> list[str]:
    """Conditions on the measures that mark low-quality texts, most telling first.

    ``stats`` has the columns of :func:`text_statistics` and ``good_col``, 1
    for good and 0 for low quality; rows where it is null don't count.  Without
    both kinds there are no rules.
    """
    rows = _measured(stats.where(F.col(good_col).isNotNull())).select(
        *MEASURES, (F.col(good_col) == 0).cast("int").alias("low"), (F.expr(f"pmod(xxhash64({', '.join(MEASURES)}), 3)") == 0).alias("held")
    )
    rows = scratch.write(rows, "labelled")
    shares = [k / CUTS for k in range(1, CUTS)]
    found = rows.agg(*(F.percentile_approx(F.when(F.col("low") == low, F.col(m)), shares, 10_000).alias(f"{m}{low}") for m in MEASURES for low in (0, 1))).first()
    cuts = {m: sorted({*(found[f"{m}0"] or ()), *(found[f"{m}1"] or ())}) for m in MEASURES}
    tests = [(m, c) for m in MEASURES for c in cuts[m]]
    places = F.array(*(F.struct(F.lit(k).alias("m"), F.expr(f"size(filter(array({', '.join(map(_number, cuts[m])) or '0D'}), c -> c <= {m}))").alias("bin")) for k, m in enumerate(MEASURES)))
    rows = scratch.write(rows.withColumn("places", places), "placed")
    rules: list[str] = []
    while tests and len(rules) < MOST_RULES:
        left = rows.where(~F.expr(" or ".join(f"({r})" for r in rules) or "false"))
        rule, best = _grow(left, cuts), ("", 0.0)
        for k, (_, low, good) in enumerate(rule, 1):
            worth = (low - good) / (low + good) if low + good else 0.0
            if low >= 2 and low >= LEAST_PRECISION * (low + good) and worth > best[1]:
                best = " and ".join(test for test, _, _ in rule[:k]), worth
        if not best[0]:
            break
        rules.append(best[0])
    scratch.drop("labelled", "placed")
    return rules


def _number(x: float) -> str:
    return f"{x!r}D" if "e" not in repr(x) else f"double('{x!r}')"


def _grow(left: DataFrame, cuts: dict[str, Sequence[float]]) -> list[tuple[str, int, int]]:
    """A conjunction's tests in order, each with the held-out low and good rows that pass all up to it."""
    rule: list[tuple[str, int, int]] = []
    names = list(cuts)
    for _ in range(LONGEST_RULE):
        inside = left.where(" and ".join(t for t, _, _ in rule) or "true").select("low", "held", F.explode("places").alias("p"))
        counted = inside.groupBy("p.m", "p.bin", "held").agg(F.sum("low").alias("low"), F.count("*").alias("n")).collect()  # a row per threshold
        best = (0.0, "", 0, 0)
        for k, name in enumerate(names):
            size = len(cuts[name]) + 1
            bins = {h: [[0, 0] for _ in range(size)] for h in (False, True)}
            for r in counted:
                if r["m"] == k:
                    bins[r["held"]][r["bin"]] = [r["low"], r["n"] - r["low"]]
            total = [sum(b[j] for b in bins[False]) for j in (0, 1)]
            if not total[0]:
                return rule
            for at, cut in enumerate(cuts[name], 1):
                for sign, part in ((">=", slice(at, None)), ("<", slice(0, at))):
                    low, good = (sum(b[j] for b in bins[False][part]) for j in (0, 1))
                    if low:
                        gain = low * (math.log2(low / (low + good)) - math.log2(total[0] / sum(total)))
                        if gain > best[0] + 1e-9:
                            held = [sum(b[j] for b in bins[True][part]) for j in (0, 1)]
                            best = (gain, f"{name} {sign} {_number(cut)}", *held)
        if not best[1]:
            break
        rule.append(best[1:])
    return rule


def apply_rules(stats: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Add ``rule``, the number of the first rule that rejects a row, or null where it passes them all."""
    verdict: Column = F.lit(None).cast("int")
    for k in reversed(range(len(rules))):
        verdict = F.when(F.expr(rules[k]), F.lit(k + 1)).otherwise(verdict)
    return _measured(stats).withColumn("rule", verdict).select(*stats.columns, "rule")
