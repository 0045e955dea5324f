"""Find personal data by weak supervision, with built-in functions only.

Patterns propose candidates of four kinds: email, ip, card and phone. Several labelers vote on each:
the kind's format check, a gazetteer of usual beginnings or endings, and the words before it.
Expectation-maximisation over the counts of vote combinations estimates how reliable each labeler is.
The resulting probabilities train a naive Bayes classifier over the votes and the span's length,
beginning and preceding word. Candidates that pass their format check are always reported; the classifier adds
those that fail it, or have none, and still look like personal data.

Null texts count as empty. Overlapping candidates of the same kind are not added twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.spans import matches, words_before
from starload.session import work_dir

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms of the plain patterns: the same matches in linear time on any text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Telephone numbers without a country code: candidates that only the classifier can accept.
NATIONAL_PHONE = r"(?<![0-9+.(-])(?=\(?[0-9]{3})(?<!\+[0-9]{1,3}[\x20.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
#: Endings of mail domains, private networks, first digits of card issuers, and country or area codes.
GAZETTEER = {"email": r"\.([a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|app|dev)$", "ip": r"^(10|127|172|192)\.",
             "card": r"^(4|5[1-5]|2[2-7]|3[47]|35|3[068]|6011|64[4-9]|65|62)",
             "phone": r"^(\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-689][0-9]|3[578][0-9]|42[0-9]|5[09][0-9]|6[7-9][0-9]|8[0578][0-9]|9[679][0-9])"
                      r"|\(?[2-9][0-9]{2}\)?)"}
FOR = {"email": "mail|contact|write", "ip": r"\bip\b|address|host|server", "card": "card|visa|account|payment", "phone": "phone|tel|call|mobile|fax"}
AGAINST = r"(order|invoice|version|isbn|serial|item|no\.?|nr\.?|#)\W*$"
#: Numbers without a country code are judged apart: how often the others are true says nothing about them.
GROUPS = (*KINDS, "national")
VOTERS = ("format", "gazetteer", "context", "counter_context")
FEATURES = ("length", "opening", "word")
#: How often each labeler is expected to vote -1, 0 and 1 on true candidates and on others, before any are seen.
EXPECTED_VOTES = {"format": ((0.02, 0.08, 0.9), (0.85, 0.1, 0.05)), "gazetteer": ((0.01, 0.19, 0.8), (0.01, 0.59, 0.4)),
                  "context": ((0.01, 0.49, 0.5), (0.01, 0.97, 0.02)), "counter_context": ((0.01, 0.98, 0.01), (0.2, 0.79, 0.01))}
#: The expectation counts as much as this many candidates.
IMAGINED, ROUNDS = 50, 12


def luhn_valid(digits: Column) -> Column:
    """Luhn check of up to 20 digits."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum((F.substring(doubled if i % 2 else padded, i, 1).cast("int") for i in range(1, 21)), F.lit(0))
    return total % 10 == 0


def passes_format(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & luhn_valid(digits)
    if kind == "phone":
        return value.startswith("+") & F.length(digits).between(9, 15)
    return F.lit(True)


def candidates(text: Column) -> Column:
    """All candidates as an array of kind, position, votes (-1, 0 or 1 each) and features."""
    digits = text.rlike("[0-9]")
    possible = {"email": F.contains(text, F.lit("@")), "ip": digits, "card": digits, "phone": F.contains(text, F.lit("+"))}
    found = [(kind, matches(text, PATTERNS[kind], possible[kind])) for kind in KINDS]
    found.append(("phone", matches(text, NATIONAL_PHONE, digits)))

    def describe(kind: str, group: str):
        def one(m: Column) -> Column:
            value, before = m["value"], words_before(text, m["start"])
            votes = [F.when(passes_format(kind, value), 1).otherwise(-1) if group == kind else F.lit(0), F.when(F.lower(value).rlike(GAZETTEER[kind]), 1).otherwise(0),
                     F.when(before.rlike(FOR[kind]), 1).otherwise(0), F.when(before.rlike(AGAINST), -1).otherwise(0)]
            word = F.pmod(F.hash(F.regexp_extract(before, r"([^\x20]*)[\x20]*$", 1)), F.lit(64))
            return F.struct(F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), F.lit(group).alias("group"), m["start"].alias("start"), m["end"].alias("end"),
                            F.array(*votes).alias("votes"),
                            F.array(F.least(F.length(value), F.lit(40)).cast("string"), F.substring(value, 1, 1), word.cast("string")).alias("features"))
        return one

    # No format check tells whether digits without a country code are a telephone number.
    return F.concat(*[F.transform(hits, describe(kind, group)) for group, (kind, hits) in zip(GROUPS, found)])


def lookup(table: dict[str, float]) -> Column:
    """A small table as a map column."""
    keys, values = list(table) or [""], list(table.values()) or [0.0]
    return F.map_from_arrays(F.array(*map(F.lit, keys)), F.array(*map(F.lit, values)))


def label_probabilities(counts: DataFrame) -> DataFrame:
    """Add ``p``, the probability of being personal data, to vote combinations (kind, votes, n).

    Each kind has its own share of true candidates, and each labeler its own habits on true and on other candidates. They start
    from what is known of the labelers. One round is one small aggregation.
    """
    def odds(yes: dict, no: dict) -> dict[str, float]:
        """Log odds of each kind and of each vote, from the votes on true candidates and on others."""
        out = {}
        for kind in GROUPS:
            true, other = (sum(votes.get((kind, 0, v), 0.0) for v in (-1, 0, 1)) for votes in (yes, no))
            out[kind] = math.log((true + 1) / (other + 1))
            for j, voter in enumerate(VOTERS):
                for v in (-1, 0, 1):
                    often = [(votes.get((kind, j, v), 0.0) + IMAGINED * usual[v + 1]) / (total + IMAGINED)
                             for votes, total, usual in zip((yes, no), (true, other), EXPECTED_VOTES[voter])]
                    out[f"{kind}|{j}|{v}"] = math.log(often[0] / often[1])
        return out

    def with_p(model: dict[str, float]) -> DataFrame:
        table = lookup(model)
        score = table[F.col("kind")]
        for j in range(len(VOTERS)):
            score += table[F.concat_ws("|", "kind", F.lit(str(j)), F.col("votes")[j].cast("string"))]
        return counts.withColumn("p", 1 / (1 + F.exp(-score)))

    model = odds({}, {})
    for _ in range(ROUNDS):
        votes = with_p(model).select("kind", "n", "p", F.posexplode("votes").alias("place", "vote"))
        rows = votes.groupBy("kind", "place", "vote").agg(F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum(F.col("n") * (1 - F.col("p"))).alias("no")).collect()
        changed = odds(*({(r["kind"], r["place"], r["vote"]): r[side] for r in rows} for side in ("yes", "no")))
        done = all(math.isclose(model[k], changed[k], abs_tol=1e-2) for k in model)
        model = changed
        if done:
            break
    return with_p(model)


def span_weights(labelled: DataFrame) -> Column:
    """Naive Bayes weights trained on label probabilities, as a map to log odds.

    ``kind|votes`` starts a candidate's score; ``kind|place|value`` adds what a feature tells beyond the votes.
    """
    weights = {f"{r['kind']}|{r['votes']}": math.log(r["p"] / (1 - r["p"])) if r["p"] < 1 else 50.0
               for r in labelled.groupBy("kind", F.concat_ws(",", F.col("votes").cast("array<string>")).alias("votes")).agg(F.max("p").alias("p")).collect()}
    parts = labelled.select("kind", "n", "p", F.posexplode("features").alias("place", "value"))
    rows = parts.groupBy("kind", "place", "value").agg(F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum(F.col("n") * (1 - F.col("p"))).alias("no")).collect()
    totals: dict[tuple, list[float]] = {}
    for r in rows:
        total = totals.setdefault((r["kind"], r["place"]), [0.0, 0.0])
        total[0] += r["yes"]
        total[1] += r["no"]
    for r in rows:
        true, other = totals[r["kind"], r["place"]]
        # A value seen rarely tells little: it is taken to be as frequent on both sides.
        usual = (r["yes"] + r["no"]) / (true + other)
        often = [(seen + IMAGINED * usual) / (total + IMAGINED) for seen, total in ((r["yes"], true), (r["no"], other))]
        weights[f"{r['kind']}|{r['place']}|{r['value']}"] = math.log(often[0] / often[1])
    return lookup(weights)


def find_personal_data(docs: DataFrame, certainty: float = 0.95) -> DataFrame:
    """doc_id, base and spans for every row of ``docs`` (doc_id, text; other columns are ignored).

    Both are arrays of (start, rank, end, kind) in order of start, then kind. ``base`` has the candidates that
    pass their format check, ``spans`` also those that the classifier adds.
    """
    path = f"{work_dir(docs.sparkSession, 'personal_data')}/candidates"
    docs.select("doc_id", candidates(F.coalesce("text", F.lit(""))).alias("found")).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    # Bounded by the possible votes and features, whatever the number of documents.
    counts = found.select(F.explode("found").alias("c")).groupBy(F.col("c.group").alias("kind"), "c.votes", "c.features").agg(F.count(F.lit(1)).alias("n"))
    counts.write.parquet(f"{path}-counts")
    weights = span_weights(label_probabilities(docs.sparkSession.read.parquet(f"{path}-counts")))
    least = math.log(certainty / (1 - certainty))

    def score(c: Column) -> Column:
        votes = F.element_at(F.col("weights"), F.concat_ws("|", c["group"], F.concat_ws(",", c["votes"].cast("array<string>"))))
        return sum((F.element_at(F.col("weights"), F.concat_ws("|", c["group"], F.lit(str(i)), c["features"][i])) for i in range(len(FEATURES))), votes)

    def placed(cs: Column) -> Column:
        return F.array_sort(F.transform(cs, lambda c: F.struct(c["start"].alias("start"), c["rank"].alias("rank"), c["end"].alias("end"), c["kind"].alias("kind"))))

    def apart(c: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))

    marked = found.withColumn("base", placed(F.filter("found", lambda c: c["votes"][0] == 1)))
    open_ = F.filter("found", lambda c: (c["votes"][0] != 1) & apart(c))
    some = marked.withColumn("open", open_).withColumn("weights", F.when(F.size("open") > 0, weights))
    added = F.when(F.size("open") > 0, placed(F.filter("open", lambda c: score(c) > least))).otherwise(F.slice("base", 1, 0))
    return some.select("doc_id", "base", F.array_sort(F.array_distinct(F.concat("base", added))).alias("spans"))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def printed(spans: Column) -> Column:
    """``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
