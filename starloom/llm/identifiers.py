"""Personal data in text: fixed patterns, and identifiers learned from their contexts.

E-mail addresses, IP addresses, card numbers and telephone numbers follow fixed
patterns.  Together with values assigned to names such as ``token`` they are
the seeds of a bootstrap: each identifier-like word belongs to lexical patterns
(its shape, and the word before it), a pattern is trusted when nearly all of its
different words are known identifiers, and words of trusted patterns become
known for the next pass, until a pass finds no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "learned")
#: Each pattern starts where the last match ended or where its first characters begin, so a long
#: run of them is read once.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])")
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word of letters, digits, "_" and "-" that could be an identifier.
WORD = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
#: Names whose assigned values are seeds.
ASSIGNED = (r"(?i)(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)"
            r"[\"']?\s{0,9}[=:]\s{0,9}[\"']?$")
CONTEXT_CHARS = 40
LEAST_TRUST, LEAST_KNOWN = 0.9, 5


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order: ``start``, ``end``, ``value`` and the text right before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.arrays_zip(values.alias("value"), F.split(text, pattern, -1).alias("gap"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(state: Column, match: Column) -> Column:
        start = state["end"] + F.length(match["gap"])
        end = start + F.length(match["value"])
        before = F.right(match["gap"], F.lit(CONTEXT_CHARS))
        return F.struct(F.coalesce(end, state["end"]).alias("end"), F.when(
            match["value"].isNotNull(), F.array_append(state["found"], F.struct(
                start.alias("start"), end.alias("end"), match["value"].alias("value"),
                before.alias("before")))).otherwise(state["found"]).alias("found"))

    return F.aggregate(found, F.struct(F.lit(0).alias("end"), none.alias("found")), add,
                       lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    reverse = F.reverse(_digits(value))

    def counted(at: Column) -> Column:
        digit = reverse.substr(at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    places = F.transform(F.sequence(F.lit(1), F.length(reverse)), counted)
    return F.aggregate(places, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def base_spans(text: Column) -> Column:
    """E-mail, IP, card and telephone spans: ``start``, ``kind`` (its place in KINDS), ``end``."""
    def of_kind(kind: str, may_hold: Column, pattern: str, holds: Column | None) -> Column:
        found = _matches(text, pattern)
        if holds is not None:
            found = F.filter(found, holds)
        spans = F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))
        return F.when(may_hold, spans).otherwise(
            F.array().cast("array<struct<start:int,kind:int,end:int>>"))

    number = text.rlike("[0-9]")
    return F.array_sort(F.concat(
        of_kind("email", F.contains(text, F.lit("@")), EMAIL, None),
        of_kind("ip", number, IP, lambda m: F.forall(F.split(m["value"], r"\."), lambda part: F.coalesce(
            part.try_cast("int") <= 255, F.lit(False)))),
        of_kind("card", number, CARD, lambda m: _passes_luhn(m["value"])),
        of_kind("phone", F.contains(text, F.lit("+")), PHONE,
                lambda m: F.length(_digits(m["value"])).between(9, 15))))


def _words(text: Column, spans: Column) -> Column:
    """Identifier-like words with their patterns; ``known`` marks the seeds."""
    def described(match: Column) -> Column:
        value = match["value"]
        sort = F.when(value.rlike("^[0-9]+$"), "digits").when(
            value.rlike("^[0-9a-fA-F]{16,}$"), "hex").otherwise("mixed")
        shape = F.when(sort == "mixed", F.regexp_replace(F.regexp_replace(F.regexp_replace(
            value, "[0-9]", "9"), "[a-z]", "a"), "[A-Z]", "A")) \
            .otherwise(F.concat(sort, F.length(value).cast("string")))
        last_word = F.lower(F.regexp_extract(match["before"], r"([\p{L}_]+)[^\p{L}_]*$", 1))
        inside = F.exists(spans, lambda s: (s["start"] < match["end"]) & (s["end"] > match["start"]))
        return F.struct(match["start"].alias("start"), match["end"].alias("end"),
                        value.alias("value"), (inside | match["before"].rlike(ASSIGNED)).alias("known"),
                        inside.alias("is_base"), F.array(F.concat(F.lit("shape "), shape), F.concat(
                            F.lit("after "), last_word, F.lit(" "), sort)).alias("patterns"))

    return F.when(text.rlike("[0-9]"), F.transform(_matches(text, WORD), described))


def _learned_values(words: DataFrame) -> DataFrame:
    """Bootstrap over the graph of ``patterns`` and ``value``: all values that become known."""
    graph = stored(words.select("value", "known", F.explode("patterns").alias("pattern"))
                   .groupBy("pattern", "value").agg(F.max("known").alias("known")), "pattern-graph")
    before, now = -1, graph.where("known").count()
    while now > before:
        trusted = graph.groupBy("pattern").agg(F.count_if("known").alias("n_known"),
                                               F.count("*").alias("n")) \
            .where((F.col("n_known") >= LEAST_KNOWN) & (F.col("n_known") >= LEAST_TRUST * F.col("n")))
        known = graph.join(trusted.select("pattern", F.lit(True).alias("trusted")), "pattern", "left") \
            .groupBy("value").agg(F.max(F.col("known") | F.coalesce("trusted", F.lit(False)))
                                  .alias("now_known"))
        graph = stored(graph.join(known, "value").select("pattern", "value",
                                                         F.col("now_known").alias("known")),
                       "pattern-graph")
        before, now = now, graph.where("known").count()
    return graph.where("known").select("value").distinct()


def with_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document, its ``base_spans``, and ``spans`` with learned ones.

    Whole texts are searched and a null text counts as empty.  Rows are told
    apart by place, so repeated rows and null ids need no special care.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select(*(F.col(c).alias(f"own_{c}") for c in keep),
                               F.monotonically_increasing_id().alias("row"), text.alias("read"),
                               base_spans(text).alias("base_spans"))
                   .withColumn("words", _words(F.col("read"), F.col("base_spans"))).drop("read"),
                   "identifier-spans")
    words = found.select("row", F.explode("words").alias("word")).select("row", "word.*")
    learned = words.where("not is_base").join(_learned_values(words), "value").groupBy("row") \
        .agg(F.collect_list(F.struct("start", F.lit(KINDS.index("learned")).alias("kind"), "end"))
             .alias("learned"))
    learned = stored(learned, "learned-spans")
    return found.join(learned, "row", "left").select(
        *(F.col(f"own_{c}").alias(c) for c in keep), "base_spans",
        F.when(F.col("learned").isNull(), F.col("base_spans"))
        .otherwise(F.array_sort(F.concat("base_spans", "learned"))).alias("spans"))


def _written(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def identifier_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the base spans, and all spans of each document.

    A span is written kind:start:end, in code points with an exclusive end.
    """
    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))) \
            .cast("long").alias(f"n_{kind}")

    return with_spans(docs, ["doc_id"]).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(_written("base_spans"), 256).alias("base_sha256"),
        _written("spans").alias("spans"))


def without_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans are replaced together, under the first one's kind.  If
    there is a column ``n_chars``, it is set to the new length of changed texts.
    """
    marks = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    whole = F.col("document")["text"]

    def cut(state: Column, span: Column) -> Column:
        pieces = F.concat(state["pieces"], F.array(
            whole.substr(state["at"] + 1, span["start"] - state["at"]),
            F.get(marks, span["kind"])))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            span["start"] >= state["at"], pieces).otherwise(state["pieces"]).alias("pieces"))

    text = F.aggregate("spans", nothing, cut, lambda state: F.concat(
        F.array_join(state["pieces"], ""), whole.substr(state["at"] + 1, F.length(whole))))
    found = with_spans(docs.select(F.struct("*").alias("document"), "text"), ["document"]) \
        .withColumn("changed", F.when(F.size("spans") > 0, text))
    new = {"text": F.col("changed")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("changed").cast(docs.schema["n_chars"].dataType)
    return found.select(*(F.when(F.col("changed").isNotNull(), new[c]).otherwise(F.col("document")[c]).alias(c)
                          if c in new else F.col("document")[c].alias(c) for c in docs.columns))
