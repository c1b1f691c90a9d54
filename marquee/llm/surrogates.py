"""Replace personal data by surrogates of the same kind and format.

Mail addresses, IP addresses, phone and card numbers, access keys and names
after a title are found, and every different entity gets one surrogate, drawn
from a keyed hash.  Long numbers whose check digit is wrong are no cards and stay.
A surname found after a title is also replaced where it stands alone later on.  The same entity is replaced alike in every document, however
it is written.  Surrogates that two entities share, or that are themselves found
in the texts, are drawn again until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.staging import document_key, documents, same_document, small_side, staged

EMAIL = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])"
KEY = r"\bAKIA[A-Z0-9]{16}\b"
CARD = r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)"
PHONE = r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\d)"
# Titles before a surname, by gender.
MALE = r"(?:Mr\.?|Herr|Monsieur|Señor|Господин)"
FEMALE = r"(?:Mrs\.?|Ms\.?|Frau|Madame|Señora|Госпожа)"
TITLE = rf"(?<!\w)(?:{MALE}|{FEMALE}) "
NAME = rf"{TITLE}\p{{Lu}}[\p{{L}}'-]+"
ANY = f"(?U){EMAIL}|{KEY}|{IP}|{PHONE}|{CARD}|{NAME}"

# Syllables of invented surnames.
LATIN = "ba be bo da den dor fal gar hel jon kel lan mar nor per ros sal tam ver win".split()
CYRILLIC = "ба бе бо да ден дор фал гар хел ян кел лан мар нор пер рос сал там вер вин".split()


def _kind(entity: Column) -> Column:
    tests = (("email", "@"), ("key", "^AKIA"), ("ip", r"^\d+\.\d+\.\d+\.\d+$"), ("phone", r"^\+"), ("card", r"^\d"))
    kind = F.lit("name")
    for name, pattern in reversed(tests):
        kind = F.when(entity.rlike(pattern), name).otherwise(kind)
    return kind


def _identity(entity: Column) -> Column:
    """What different spellings of one entity have in common."""
    kind = _kind(entity)
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(entity, r"\D", "")).when(kind == "email", F.lower(entity))
            .when(kind == "name", F.regexp_replace(entity, TITLE, "")).otherwise(entity))


def _drawn(i: Column | int) -> Column:
    """The i-th number from 0 to 65535 of an entity's keyed hash."""
    at = (F.lit(i) if isinstance(i, int) else i) % 31 * 4 + 1
    return F.conv(F.substring(F.col("draw"), at, F.lit(4)), 16, 10).cast("int")


def _of(choices: list[str], i: Column | int) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), _drawn(i) % len(choices) + 1)


def _digits(text: Column, kept: int) -> Column:
    """Other digits in place of all but the first ``kept`` characters."""
    chars = F.split(text, "")
    return F.array_join(F.transform(chars, lambda c, i: F.when(i < kept, c).otherwise((_drawn(i) % 10).cast("string"))), "")


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes its checksum valid."""
    digits = F.reverse(F.split(F.substring(number, F.lit(1), F.length(number) - 1), ""))
    doubled = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _surrogate() -> Column:
    """A surrogate for ``identity`` of ``kind``, from the numbers in ``draw``."""
    identity, kind = F.col("identity"), F.col("kind")
    local = F.transform(F.split(F.substring_index(identity, "@", 1), ""), lambda c, i: F.when(
        c.rlike(r"\d"), (_drawn(i) % 10).cast("string")).when(c.rlike(r"[.+_-]"), c).otherwise(F.char(_drawn(i) % 26 + 97)))
    email = F.concat(F.array_join(local, ""), F.lit("@"), _of(["mail", "post", "inbox", "home"], 29), (_drawn(30) % 1000).cast("string"), F.lit(".example.com"))
    ip = F.concat_ws(".", *((_drawn(i) % 254 + 1).cast("string") for i in range(4)))
    key = F.concat(F.lit("AKIA"), *(F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), _drawn(i) % 32 + 1, F.lit(1)) for i in range(16)))
    # Each further attempt adds a syllable, so there are always enough surnames.
    surname = lambda syllables: F.initcap(F.array_join(F.slice(F.array(*(_of(syllables, i) for i in range(16))), F.lit(1), F.least(F.col("attempt") + 4, F.lit(16))), ""))
    name = F.when(identity.rlike(r"\p{IsCyrillic}"), surname(CYRILLIC)).otherwise(surname(LATIN))
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "key", key).when(kind == "phone", _digits(identity, 1))
            .when(kind == "card", _with_check_digit(_digits(identity, 1))).otherwise(name))


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """One distinct surrogate per ``(kind, identity)``, none of which is itself an entity."""
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        draw = F.sha2(F.concat_ws("\x1f", F.lit(secret), "kind", "identity", F.col("attempt").cast("string")), 512)
        made = staged(drawn.withColumn("draw", draw).withColumn("surrogate", _surrogate()).drop("draw"), "surrogates")
        shared = made.groupBy("kind", "surrogate").agg(F.count("*").alias("n"), F.min("identity").alias("first")).where("n > 1")
        real = entities.select("kind", F.col("identity").alias("surrogate"), F.lit(2).cast("long").alias("n"), F.lit(None).cast("string").alias("first"))
        taken = shared.unionByName(real.join(made.select("kind", "surrogate"), ["kind", "surrogate"], "left_semi"))
        again = made.join(taken, ["kind", "surrogate"]).where("first IS NULL OR identity <> first").select("kind", "identity").distinct()
        again = staged(again, "surrogates-again")
        if again.isEmpty():
            return made.select("kind", "identity", "surrogate")
        drawn = made.drop("surrogate").join(again.withColumn("more", F.lit(1)), ["kind", "identity"], "left").select(
            "kind", "identity", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt"))


def _as_written(entity: Column, surrogate: Column) -> Column:
    """The surrogate with the separators or capitals of the entity it replaces."""
    place = lambda i: F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"\D", ""))
    spaced = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(surrogate, place(i), F.lit(1))).otherwise(c)), "")
    kind = _kind(entity)
    capitals = (kind == "email") & (entity == F.upper(entity))
    title = F.regexp_extract(entity, TITLE, 0)
    return F.when(kind.isin("phone", "card"), spaced).when(kind == "name", F.concat(title, surrogate)).when(capitals, F.upper(surrogate)).otherwise(surrogate)


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Documents with surrogates in their texts: rows as ``row``, new ``text``, ``n_replaced``.

    Texts without personal data, empty and null ones stay as they are.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    holders = staged(docs.select(*document_key(), found.alias("found")).where(F.size("found") > 0).distinct(), "personal-data")
    each = holders.select("doc_id", "text_key", F.posexplode("found").alias("pos", "entity")).select(
        "*", _kind(F.col("entity")).alias("kind"), _identity(F.col("entity")).alias("identity"))
    real = (F.col("kind") != "card") | F.expr("luhn_check(identity)")
    surrogates = assign_surrogates(staged(each.where(real).select("kind", "identity").distinct(), "entities"), secret)
    written = _as_written(F.col("entity"), F.col("surrogate"))
    new = each.join(surrogates, ["kind", "identity"], "left").select("doc_id", "text_key", F.struct(
        "pos", F.when(F.col("surrogate").isNotNull(), written).otherwise(F.col("entity")).alias("new"), F.col("surrogate").isNotNull().alias("changed"),
        F.when(F.col("kind") == "name", F.struct(F.col("identity").alias("old"), F.col("surrogate").alias("new"))).alias("name")).alias("one"))
    lists = staged(new.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list("one")).alias("new")), "replacements")
    rows = docs.select(F.struct("*").alias("row"), *document_key())
    between = F.split(F.col("row.text"), ANY, -1)
    text = F.array_join(F.flatten(F.zip_with(between, F.col("new.new"), lambda gap, x: F.array(gap, F.coalesce(x, F.lit(""))))), "")
    names = F.array_distinct(F.filter("new.name", lambda n: n.isNotNull()))
    alone = lambda old: F.concat(F.lit(r"(?<![\p{L}'-])"), old, F.lit(r"(?![\p{L}-])"))
    text = F.aggregate(names, text, lambda t, n: F.regexp_replace(t, alone(n["old"]), n["new"]))
    return rows.alias("d").join(small_side(lists).alias("n"), same_document("d", "n"), "left").select(
        "row", F.when(F.col("new").isNull(), F.col("row.text")).otherwise(text).alias("text"),
        F.greatest(F.size(F.filter("new", lambda x: x["changed"])), F.lit(0)).cast("long").alias("n_replaced"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced.

    The secret comes from the setting ``marquee.surrogate.secret``, so that runs can agree or differ.
    """
    secret = spark.conf.get("marquee.surrogate.secret", "unset")
    return replace_personal_data(documents(spark, data_dir).select("doc_id", "text"), secret).select("row.doc_id", "text", "n_replaced")
