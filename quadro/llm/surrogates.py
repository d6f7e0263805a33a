"""Replacing personal data in texts by made-up data of the same kind."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import documents, stored

# What is looked for; bounded repeats keep the search linear in the text. A
# secret goes on to the next white space or quote, however long it is.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": r"\b(?i:password|passwd|secret|token|api_key|apikey)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{8,}",
    "key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "tax id": r"(?<!\d)(?:\d{3}\.\d{3}\.\d{3}-\d{2}|\d{3}-\d{2}-\d{4})(?!\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<![\d+])\+[1-9](?:[ ./()-]{0,3}\d){7,14}(?!\d)"  # +49 30 1234567
    r"|(?<![\d.+-])(?:0\d(?:[ .-]?\d{2}){4}"  # 06 12 34 56 78
    r"|(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])(?:\d{5,8}|\d{3,4}[ -]\d{2,5})"  # 030 1234567
    r"|[6-9]\d{2}(?:[ -]\d{3}){2}|[6-9]\d{2}(?:[ -]\d{2}){3}|9\d[ -]\d{3}(?:[ -]\d{2}){2})(?![ .-]?\d)",  # 612 345 678
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
}
ANY = "|".join(PATTERNS.values())
NAME = r"\p{Lu}\p{L}{1,30}"
WOMAN = r"\b(?:Mrs|Ms|Miss|Frau|Mme|Sra|Dona|Госпожа)\.? "
TITLED = rf"(?:{WOMAN}|\b(?:Mr|Herr|Monsieur|Sr|Господин)\.? ){NAME}(?: {NAME}){{0,3}}"
# In texts with titled names every capitalized word may be one of them again.
ANY_OR_NAME = rf"{ANY}|(?<!\p{{L}}){NAME}(?!\p{{L}}|[\p{{L}}0-9._%+-]{{0,64}}@)"
# Whatever is looked for holds one of these: an @, seven digits close together,
# four numbers between dots, a secret's name, a key's start or a title. This is
# far quicker to test than the patterns themselves.
HINT = (
    r"@|\d(?:[ ./()-]{0,3}\d){6}|\d\.\d{1,3}\.\d{1,3}\.\d|A(?:KIA|SIA)|(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]"
    r"|(?:M(?:rs?|s|iss|me|onsieur)|Frau|Sra?|Dona|Herr|Госпожа|Господин)\.? \p{Lu}"
)
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# The part of a match that stays: a secret's name, a country code or the 0 in its place.
STAYS = {"secret": r"^[^=:]*[=:]\s*[\"']?", "phone": rf"^(?:\+{COUNTRY}[ .-]*(?:\(0\) ?)?|\(?0)"}
NAMES = ("woman", "man", "family")  # given names by gender, family names
# Made-up given names by gender and script.
GIVEN = {
    ("woman", "latin"): "Anna Clara Elena Irene Julia Laura Marta Nora Paula Sofia".split(),
    ("man", "latin"): "Bruno Daniel Emil Felix Hugo Jonas Leon Martin Oscar Victor".split(),
    ("woman", "cyrillic"): "Анна Вера Елена Ирина Мария Нина Ольга Софья".split(),
    ("man", "cyrillic"): "Антон Борис Иван Лев Максим Олег Павел Юрий".split(),
}
SYLLABLES = {"latin": "ba de fi go lu ma ne ri so tu va wen kel mor sal tin".split(), "cyrillic": "ба де фи го лу ма не ри со ту ва кол мир сан тов лин".split()}


def _kind(value: Column) -> Column:
    kinds = [F.when(value.rlike(f"^(?:{p})$"), k) for k, p in PATTERNS.items()]
    return F.coalesce(*kinds)


def _head(kind: Column, value: Column) -> Column:
    return F.coalesce(*(F.when(kind == k, F.regexp_extract(value, p, 0)) for k, p in STAYS.items()), F.lit(""))


def _entity(kind: Column, body: Column) -> Column:
    """What two mentions of one entity have in common: letters and digits,
    without case; the full form for addresses that dots divide."""
    return F.when(kind.isin("email", "ip", *NAMES), F.lower(body)).otherwise(F.lower(F.regexp_replace(body, "[^A-Za-z0-9]", "")))


def _surrogate(kind: Column, entity: Column, body: Column, attempt: Column, secret: str) -> Column:
    """A keyed replacement for `body`, a mention of `entity`: digits become
    digits and letters letters of the same case, all else stays. Counted from
    the end, so that differently written mentions agree."""
    digest = F.sha2(F.concat_ws("|", F.lit(secret), kind, entity, attempt.cast("string")), 512)
    number = lambda at: F.conv(F.substr(digest, (at * 2) % 126 + 1, F.lit(3)), 16, 10).cast("int")
    after = lambda i: F.char_length(F.regexp_replace(F.substr(body, i + 1, F.lit(1000)), "[^A-Za-z0-9]", ""))
    kept_end = F.when(kind == "email", F.char_length(F.regexp_extract(body, r"[A-Za-z]+$", 0))).otherwise(0)

    def swap(c: Column, i: Column) -> Column:
        letter = lambda first: F.char(F.lit(ord(first)) + number(after(i)) % 26)
        digit = F.when(after(i) == F.char_length(F.regexp_replace(body, "[^0-9]", "")), number(after(i)) % 9 + 1).otherwise(number(after(i)) % 10)
        changed = F.when(c.rlike("[0-9]"), digit.cast("string")).when(c.rlike("[a-z]"), letter("a")).when(c.rlike("[A-Z]"), letter("A")).otherwise(c)
        return F.when(after(i) <= kept_end, c).when((kind == "key") & (i < 4), c).otherwise(changed)

    ip = F.concat_ws(".", *((number(F.lit(i)) % 254 + 1).cast("string") for i in range(4)))

    def name(script: str) -> Column:
        part = lambda words, at: F.get(F.array(*map(F.lit, words)), number(at) % len(words))
        given = F.when(kind == "woman", part(GIVEN["woman", script], F.lit(1))).otherwise(part(GIVEN["man", script], F.lit(1)))
        syllables = lambda last: F.initcap(F.array_join(F.transform(F.sequence(F.lit(2), last), lambda i: part(SYLLABLES[script], i)), ""))
        return F.when(kind == "family", syllables(attempt + 4)).otherwise(F.concat_ws("-", given, F.when(attempt > 0, syllables(attempt + 1))))

    named = F.when(body.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    other = F.array_join(F.transform(F.split(body, ""), swap), "")
    return F.when(kind == "ip", ip).when(kind.isin(*NAMES), named).otherwise(other)


def _without_collisions(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, entity, attempt): the first attempts under which no two entities
    get one surrogate, and none gets what is another's real value."""
    made = lambda df: df.withColumn("made", _entity(F.col("kind"), _surrogate(F.col("kind"), F.col("entity"), F.col("entity"), F.col("attempt"), secret)))
    table = stored(made(entities.withColumn("attempt", F.lit(0))), "entities")
    while True:
        owner = table.groupBy("kind", "made").agg(F.min(F.struct("attempt", "entity")).alias("owner"))
        real = table.select("kind", F.col("entity").alias("made"), F.lit(True).alias("real"))
        judged = table.join(owner, ["kind", "made"]).join(real, ["kind", "made"], "left")
        clash = (F.col("owner.entity") != F.col("entity")) | F.col("real").isNotNull()
        judged = stored(judged.select("kind", "entity", (F.col("attempt") + clash.cast("int")).alias("attempt"), clash.alias("clash")), "entities")
        if not judged.where("clash").limit(1).count():
            return judged.select("kind", "entity", "attempt")
        table = stored(made(judged.drop("clash")), "entities")


def _names(docs: DataFrame) -> DataFrame:
    """The names that stand after a title in each text, word by word: _doc,
    value, kind. The last word is the family name."""
    titled = docs.select("_doc", F.explode(F.regexp_extract_all("text", F.lit(TITLED), F.lit(0))).alias("titled"))
    words = F.split(F.regexp_replace("titled", r"^\S+ ", ""), " ")
    given = F.when(F.col("titled").rlike(f"^{WOMAN}"), "woman").otherwise("man")
    each = titled.select("_doc", given.alias("given"), F.size(words).alias("n"), F.posexplode(words).alias("i", "value"))
    kind = F.when(F.col("i") == F.col("n") - 1, "family").otherwise(F.col("given"))
    return each.groupBy("_doc", "value").agg(F.min(kind).alias("kind"))  # "family" comes first


def with_surrogates(docs: DataFrame, secret: str) -> DataFrame:
    """`docs` with the personal data in `text` replaced, and the column
    n_replaced (long) added.

    E-mail and IP addresses, phone, card and tax numbers, passwords, tokens
    and access keys, and names are replaced by made-up values of the same
    format; names keep gender and script. A name is known by a title before
    it, and then replaced wherever the same text has it again, whole or in
    part. The replacement depends on the entity and on `secret`: mentions of
    one entity, however written, agree across all texts, and different
    entities stay different; given and family names are entities of their own.
    A whole name counts once in n_replaced. n_chars, if there, is brought up
    to date.

    Null texts stay null. Rows repeating doc_id and text are treated alike, a
    null doc_id is allowed, and an empty table stays empty."""
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    # Only texts that may hold personal data are kept aside and joined.
    plain = docs.where(~hinted).withColumn("n_replaced", F.lit(0).cast("long"))
    keyed = stored(docs.where(hinted), "hinted").withColumn("_doc", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    names = stored(_names(keyed), "names")
    keyed = keyed.join(names.select("_doc", F.lit(True).alias("_named")).distinct(), "_doc", "left")
    matches = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    found = keyed.select("_doc", F.posexplode(F.when(F.col("_named"), matches(ANY_OR_NAME)).otherwise(matches(ANY))).alias("at", "value"))
    found = found.withColumn("kind", _kind(F.col("value")))
    found = found.join(names.withColumnRenamed("kind", "name"), ["_doc", "value"], "left").withColumn("kind", F.coalesce("kind", "name")).drop("name")
    found = found.withColumn("head", _head(F.col("kind"), F.col("value"))).withColumn("body", F.expr("substr(value, char_length(head) + 1)"))
    found = stored(found.withColumn("entity", _entity(F.col("kind"), F.col("body"))), "found")
    attempts = _without_collisions(found.where("kind is not null").select("kind", "entity").distinct(), secret)
    new = _surrogate(F.col("kind"), F.col("entity"), F.col("body"), F.coalesce("attempt", F.lit(0)), secret)
    # One row for each way of writing, so that frequent values are made once.
    forms = found.select("kind", "entity", "head", "body").distinct().join(attempts, ["kind", "entity"])
    forms = stored(forms.select("kind", F.concat("head", "body").alias("value"), F.concat("head", new).alias("new")), "forms")
    changed = found.where("kind is not null").join(forms, ["kind", "value"]).select("_doc", "at", "new", F.col("kind").isin(*NAMES).alias("name"), F.lit(True).alias("hit"))
    same = found.where("kind is null").select("_doc", "at", F.col("value").alias("new"), F.lit(False).alias("name"), F.lit(False).alias("hit"))
    changed = changed.union(same).groupBy("_doc").agg(F.sort_array(F.collect_set(F.struct("at", "new", "name", "hit"))).alias("_new"))
    out = keyed.join(changed, "_doc", "left")
    between = F.when(F.col("_named"), F.split("text", ANY_OR_NAME, -1)).otherwise(F.split("text", ANY, -1))
    out = out.withColumn("_between", F.when(F.col("_new").isNotNull(), between))
    text = F.array_join(F.zip_with("_between", F.col("_new.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    goes_on = lambda x, i: x["name"] & (i > 0) & F.coalesce(F.get("_new", i - 1)["name"], F.lit(False)) & (F.get("_between", i) == " ")
    mentions = F.size(F.filter("_new", lambda x, i: x["hit"] & ~goes_on(x, i)))
    out = out.withColumns({
        "text": F.when(F.col("_new").isNull(), F.col("text")).otherwise(text),
        "n_replaced": F.when(F.col("_new").isNull(), 0).otherwise(mentions).cast("long"),
    })
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("_new").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast(kind)))
    return plain.union(out.select(plain.columns))


def documents_with_surrogates(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """All `documents` with their personal data replaced. Without a `secret`
    the run takes a random key, so nobody can work the surrogates out again."""
    return with_surrogates(documents(spark, base_dir), secret or token_hex(32))
