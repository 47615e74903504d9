"""Which differently spelt lender names mean the same institution.

Record linkage after Fellegi and Sunter ("A theory for record linkage",
1969): pairs of names are compared field by field, and
expectation-maximisation learns how telling each outcome is, without labelled
pairs.  If a release has no slips of the pen, names one letter apart count as
different lenders; if it has many, they start to join.
"""

from __future__ import annotations

from itertools import product
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import city_key
from quarry.operators.graph import connected_components
from quarry.session import cut_lineage

# Words that tell what kind of institution a lender is, not which one.
FORM_WORDS = [
    "ASSOCIATION", "BANCORP", "BANK", "CAPITAL", "CO", "COMMUNITY", "CORP", "CREDIT", "FEDERAL", "FINANCIAL", "FSB", "INC",
    "LLC", "LOAN", "NATIONAL", "SAVINGS", "STATE", "TRUST", "UNION",
]
# Short forms, each with the words it stands for.
SHORT_FORMS = {
    "NA": "NATIONAL ASSOCIATION",
    "FCU": "FEDERAL CREDIT UNION",
    "CU": "CREDIT UNION",
    "NATL": "NATIONAL",
    "BK": "BANK",
    "COMPANY": "CO",
    "CORPORATION": "CORP",
    "INCORPORATED": "INC",
}

# The compared fields with their outcomes: first guesses of the shares among equal and among different lenders.
FIELDS = {
    "own_name": {"equal": (0.9, 0.5), "one slip": (0.1, 0.5)},
    "form": {"equal": (0.9, 0.1), "part": (0.05, 0.3), "different": (0.05, 0.6)},
    "use": {"rare": (0.7, 0.3), "common": (0.3, 0.7)},
}


def _words(lender: Column) -> Column:
    """Upper-case words without punctuation; short forms are written out."""
    text = F.regexp_replace(F.regexp_replace(city_key(lender), r"[.'’]", ""), r"[^\p{L}\p{M}\p{N}]+", " ")
    for short, full in SHORT_FORMS.items():
        text = F.regexp_replace(text, rf"\b{short}\b", full)
    return F.filter(F.split(text, " "), lambda w: ~w.isin("", "AND", "THE"))


def _letters(word: Column) -> Column:
    return F.array_sort(F.split(word, ""))


def _form_word(word: Column) -> Column:
    """The form word that ``word`` is, also with one wrong or two swapped letters in a word of four or more; else null."""
    near = F.filter(
        F.array(*[F.lit(f) for f in FORM_WORDS if len(f) >= 4]),
        lambda f: (F.left(f, F.lit(1)) == F.left(word, F.lit(1)))
        & ((F.levenshtein(f, word) <= 1) | ((F.levenshtein(f, word) == 2) & (_letters(f) == _letters(word)))),
    )
    return F.when(word.isin(FORM_WORDS), word).otherwise(F.get(near, F.lit(0)))


def _names(lenders: DataFrame) -> DataFrame:
    """Each spelling with its own name (what is left without form words), its form and its number of loans."""
    spellings = lenders.where(F.trim("lender") != "").groupBy("lender").agg(F.count(F.lit(1)).alias("loans"))
    words = spellings.withColumn("words", _words(F.col("lender")))
    own = F.array_join(F.filter("words", lambda w: _form_word(w).isNull()), "")
    form = F.array_sort(F.array_distinct(F.filter(F.transform("words", _form_word), lambda w: w.isNotNull())))
    # A name made of form words only, or of signs only, is compared as it stands.
    whole = F.coalesce(F.nullif(F.array_join("words", ""), F.lit("")), F.col("lender"))
    return words.select("lender", "loans", F.coalesce(F.nullif(own, F.lit("")), whole).alias("own_name"), form.alias("form"))


def _one_letter_less(text: Column) -> Column:
    """The text and all texts made by leaving out one letter; texts one slip apart have one of them in common."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))),
    )
    return F.array_distinct(F.array_append(shorter, text))


def _use(rarer: Column, other: Column) -> Column:
    return F.when(rarer * 10 <= other, "rare").otherwise("common")


def _compared(names: DataFrame) -> DataFrame:
    """Pairs ``(lender, other)`` worth judging, the rarer spelling first, with the outcome of each field.

    Spellings with equal own name and form are each compared with the most
    used of them only, and only those are compared with one another.
    """
    order = Window.partitionBy("own_name", "form").orderBy(F.desc("loans"), "lender")
    led = names.withColumn("lead", F.first(F.struct("loans", "lender")).over(order))
    variants = led.where("lender <> lead.lender").select(
        "lender",
        F.col("lead.lender").alias("other"),
        F.lit("equal").alias("own_name"),
        F.lit("equal").alias("form"),
        _use(F.col("loans"), F.col("lead.loans")).alias("use"),
    )
    leads = led.where("lender = lead.lender").select("lender", "loans", "own_name", "form")
    own = leads.select("own_name").distinct().withColumn("piece", F.explode(_one_letter_less(F.col("own_name"))))
    # Own names of three letters or fewer are too short to tell a slip from another name.
    near = (
        own.alias("a")
        .join(own.alias("b"), "piece")
        .where("a.own_name = b.own_name OR least(char_length(a.own_name), char_length(b.own_name)) > 3")
        .select(F.col("a.own_name").alias("own_a"), F.col("b.own_name").alias("own_b"))
        .distinct()
    )
    a, b = leads.alias("a"), leads.alias("b")
    shared = F.size(F.array_intersect("a.form", "b.form"))
    pairs = (
        near.join(a, F.col("own_a") == F.col("a.own_name"))
        .join(b, F.col("own_b") == F.col("b.own_name"))
        .where("struct(a.loans, b.lender) < struct(b.loans, a.lender)")
        .select(
            F.col("a.lender").alias("lender"),
            F.col("b.lender").alias("other"),
            F.when(F.col("own_a") == F.col("own_b"), "equal").otherwise("one slip").alias("own_name"),
            F.when(F.col("a.form") == F.col("b.form"), "equal")
            .when(shared == F.least(F.size("a.form"), F.size("b.form")), "part")
            .otherwise("different")
            .alias("form"),
            _use(F.col("a.loans"), F.col("b.loans")).alias("use"),
        )
    )
    return variants.unionByName(pairs)


def match_probabilities(counts: dict[tuple[str, ...], int], steps: int = 200) -> dict[tuple[str, ...], float]:
    """Probability that a pair is one lender, for every combination of outcomes of ``FIELDS``.

    ``counts`` says how many pairs show each combination.  Names with the same
    words are one lender for certain; the rest is learned around them.  The first
    guesses weigh as much as ten pairs, so a table with few pairs still gives sense.
    """
    guess = [[{o: g[side] for o, g in outcomes.items()} for outcomes in FIELDS.values()] for side in (0, 1)]
    shares, same = guess, 0.5

    def probability(pattern: tuple[str, ...]) -> float:
        if pattern[:2] == ("equal", "equal"):
            return 1.0
        one, two = (prod(field[o] for field, o in zip(side, pattern)) for side in shares)
        return same * one / (same * one + (1 - same) * two)

    for _ in range(steps):
        weights = {p: (n * probability(p), n * (1 - probability(p))) for p, n in counts.items()}
        totals = [sum(w[side] for w in weights.values()) for side in (0, 1)]
        shares = [
            [
                {o: (10 * g + sum(w[side] for p, w in weights.items() if p[i] == o)) / (10 + totals[side]) for o, g in field.items()}
                for i, field in enumerate(guess[side])
            ]
            for side in (0, 1)
        ]
        same = (5 + totals[0]) / (10 + sum(totals))
    return {p: probability(p) for p in product(*FIELDS.values())}


def lender_identities(lenders: DataFrame, least: float = 0.9) -> DataFrame:
    """Each spelling in column ``lender`` with the institution it means, named by that one's most used spelling.

    ``probability`` is that of the spelling's link to a more used one, null
    where it has none.  Null and blank names are left out.  A spelling is linked
    only to its likeliest partner, so similar lenders do not chain together.
    """
    names = cut_lineage(_names(lenders))
    pairs = cut_lineage(_compared(names))
    fields = list(FIELDS)
    # There are twelve combinations of outcomes at most.
    counts = {tuple(row[f] for f in fields): row["count"] for row in pairs.groupBy(*fields).count().collect()}
    known = F.create_map(*[F.lit(x) for p, v in match_probabilities(counts).items() for x in ("/".join(p), v)])
    links = (
        pairs.withColumn("probability", known[F.concat_ws("/", *fields)])
        .where(F.col("probability") >= least)
        .join(names.select(F.col("lender").alias("other"), "loans"), "other")
        .groupBy("lender")
        .agg(F.max(F.struct("probability", "loans", "other")).alias("best"))
        .select("lender", "best.other", "best.probability")
    )
    groups = connected_components(links, "lender", "other").withColumnRenamed("node", "lender")
    placed = names.join(groups, "lender", "left").join(links.drop("other"), "lender", "left")
    placed = placed.withColumn("component", F.coalesce("component", "lender"))
    # Among equally used spellings the alphabetically first one names the institution.
    used = placed.groupBy("component").agg(
        F.min(F.struct(-F.col("loans"), "lender")).alias("top"), F.sum("loans").alias("institution_loans")
    )
    return placed.join(used, "component").select(
        "lender", F.col("top.lender").alias("institution"), "loans", "institution_loans", "probability"
    )
