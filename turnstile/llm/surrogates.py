"""Replace personal data with keyed surrogates of the same kind and format.

E-mail addresses, phone, card and account numbers, IP addresses, secret keys and names
after a form of address are found by pattern. A surrogate follows from a secret key and the
entity, so one entity gets the same surrogate everywhere, however it is written: in capitals,
or a phone number with or without its country code. It keeps the layout, letter case, script,
the gender of first names and a valid check digit. Surrogates are compared with each other
and with all real entities, and those that collide are drawn again, so different entities
stay different. All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.common import stored

HE, SHE = "Mr|Herr|Monsieur|Señor|Sr", "Mrs|Ms|Miss|Frau|Madame|Señora|Mme|Mlle|Sra|Srta"
TITLES = f"{HE}|{SHE}|Dr|Dra|Prof"
TITLE = rf"\b(?:{TITLES})\.? "
NAME = r"\p{Lu}[\p{L}'-]"
# Groups that may repeat without limit are possessive, since each repeat of others takes room on the stack.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
IBAN = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
SECRET = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[a-z]_[A-Za-z0-9]{36})(?![\p{L}\p{N}])"
# North American and other international numbers, then those written as within France, Germany and Spain.
PHONE = (r"(?<![\p{L}\p{N}])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
         r"|\+\d{1,3}[ .-]?(?:\(0\) ?)?(?:\d(?:[ .-]\d\d){4}|\d{2,4}(?:[ .-]?\d{2,4}){2,4})"
         r"|0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})"
         r"|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?/ ?|[ -]))(?:\d{5,8}|\d{3,4} \d{3,4}|\d{3} \d\d \d\d|\d\d \d\d \d\d(?: \d\d)?)"
         r"|(?<!\d[ .,])(?:[6-9]\d\d(?: \d{3} \d{3}|-\d{3}-\d{3}| \d\d \d\d \d\d)|[89]\d \d{3} \d\d \d\d))(?!\d)")
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\p{{L}}\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
# All eight groups, or a first group as networks have it and a gap.
HEX = "[0-9A-Fa-f]"
LONG_ADDRESS = (rf"(?<![\p{{L}}\p{{N}}:])(?:(?:{HEX}{{1,4}}:){{7}}{HEX}{{1,4}}"
                rf"|[23Ff]{HEX}{{3}}(?::{HEX}{{1,4}}){{0,5}}::(?:{HEX}{{1,4}}(?::{HEX}{{1,4}}){{0,5}})?)(?!:?[\p{{L}}\p{{N}}])")
NUMBER = r"(?<![\p{L}\p{N}])(?:\d{3}-\d{2}-\d{4}|\d{4}(?: \d{6} |-\d{6}-)\d{5}|\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{13,19})(?!\d)"
# The look behind comes after the capital letter, as it is slow and few letters are capitals.
# A title after a title is no name, and a final 's is an ending.
PERSON = (rf"\p{{Lu}}(?:(?<={TITLE}\p{{Lu}})|(?<={TITLE}{NAME}{{1,30}} \p{{Lu}}))"
          r"(?!(?:(?<=D)ra?|(?<=P)rof)(?![\p{L}'-]))(?:[\p{L}-]++|'(?=\p{L})(?!s(?![\p{L}'-])))++")
ENTITY = "|".join([EMAIL, IBAN, SECRET, NUMBER, PHONE, ADDRESS, LONG_ADDRESS, PERSON])
# Only texts with one of these or a form of address can hold an entity.
HINT = r"[0-9@]|::"

# Sorted so that the kinds that tell more come first.
NAME_KINDS = ["her_name", "his_name", "surname"]

VOWELS, CONSONANTS = "aeiou", "bcdfghklmnprstvw"
CYRILLIC = "аеиоуыэюя", "бвгдзклмнпрст"
GREEK = "αεηιουω", "βγδζθκλμνπρστφχ"


def _has_entity() -> Column:
    text = F.col("text")
    hint = text.rlike(HINT)
    for title in TITLES.split("|"):
        hint |= text.contains(title)
    return F.coalesce(hint & text.rlike(ENTITY), F.lit(False))


def _found(docs: DataFrame) -> DataFrame:
    """Each different text with entities, once: its digest, the entities and the text between them.

    A name that stands after a form of address is looked for in the whole text. It has
    only letters, hyphens and apostrophes, so it is a pattern as it stands.
    """
    names = F.array_distinct(F.regexp_extract_all("text", F.lit(PERSON), F.lit(0)))
    again = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}'-])(?=\p{Lu})(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}-])"))
    return (docs.where(_has_entity())
            .groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("text").alias("text"))
            .withColumn("entity", F.when(F.size(names) > 0, again).otherwise(ENTITY))
            .select("digest", F.regexp_extract_all("text", F.col("entity"), F.lit(0)).alias("entities"),
                    F.split("text", F.col("entity"), -1).alias("gaps")))


def _mentions(found: DataFrame) -> DataFrame:
    """One row per mention: ``digest``, ``pos``, ``entity``, its ``kind`` and the ``key`` that all its spellings share."""
    e, gap, after = F.col("entity"), F.get("gaps", F.col("pos")), F.get("gaps", F.col("pos") + 1)
    first = (after == " ") & F.get("entities", F.col("pos") + 1).rlike(rf"^{NAME}+$")
    kind = (F.when(e.contains("@"), "email").when(e.contains(":"), "long_address").when(e.rlike(rf"^{ADDRESS}$"), "address")
            .when(e.rlike(r"^\d{3}-\d{2}-\d{4}$"), "number").when(e.rlike(rf"^(?:{PHONE})$"), "phone")
            .when(e.rlike(rf"^(?:{SECRET})$"), "secret").when(e.rlike(rf"^(?:{IBAN})$"), "account").when(e.rlike(r"^\d"), "number")
            .when(first & gap.rlike(rf"\b(?:{HE})\.? $"), "his_name").when(first & gap.rlike(rf"\b(?:{SHE})\.? $"), "her_name")
            .otherwise("surname"))
    written = F.lower("entity")
    key = (F.when(F.col("kind") == "phone", F.regexp_replace(F.regexp_replace(F.regexp_replace(written, COUNTRY, ""), r"\D", ""), "^0", ""))
           .when(F.col("kind").isin("number", "account"), F.regexp_replace(written, "[ -]", "")).otherwise(written))
    # A name shown to be a man's or a woman's first name is that wherever it stands in the text.
    known = F.when(F.col("kind").isin(*NAME_KINDS), F.min("kind").over(Window.partitionBy("digest", "key", F.col("kind").isin(*NAME_KINDS)))).otherwise(F.col("kind"))
    return (found.select("digest", "gaps", "entities", F.posexplode("entities").alias("pos", "entity"))
            .withColumn("kind", kind).withColumn("key", key).select("digest", "pos", "entity", known.alias("kind"), "key"))


LETTER = r"[\p{L}\p{N}]"


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\p{L}\p{N}]", "")


def _template() -> Column:
    """What may stand for each letter and digit of a key: 1 and 2 for a leading digit, K to keep it,
    H for a hexadecimal digit, M and F for the end of a first name; others stand for their own sort."""
    key, kind = F.col("key"), F.col("kind")
    domain_end = F.length(_plain(F.substring_index(key, ".", -1)))
    octets = F.regexp_replace(F.regexp_replace(key, r"\b\d(?=\d\d)", "A"), r"\b\d", "B")
    core = _plain(key)
    rest = F.substring(core, F.lit(1), F.length(core) - 1)
    return (F.when(kind == "email", F.concat(F.substring(core, F.lit(1), F.length(core) - domain_end), F.repeat(F.lit("K"), domain_end)))
            .when(kind == "address", _plain(octets)).when(kind == "secret", F.regexp_replace(core, "[a-f]", "H"))
            .when(kind == "long_address", F.concat(F.lit("K"), F.regexp_replace(rest, "[a-f]", "H")))
            .when(kind == "account", F.concat(F.lit("KK"), F.substring(core, F.lit(3), F.length(core))))
            .when(kind == "his_name", F.concat(rest, F.lit("M"))).when(kind == "her_name", F.concat(rest, F.lit("F")))
            .when(kind.isin("number", "phone"), F.regexp_replace(core, "^[1-9]", "B")).otherwise(core))


def _characters(text: Column | str, sort: str = "(?s).") -> Column:
    return F.regexp_extract_all(text, F.lit(sort), F.lit(0))


def _surrogate(secret: str) -> Column:
    """The replacement of each letter and digit of ``core``, as an array."""
    seed = F.concat_ws("\u0000", F.lit(secret), "kind", "key", "attempt")
    hashed = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256))

    def letter(noise: Column, pair: Column, i: Column) -> Column:
        old, form = pair["old"], pair["form"]
        at = F.conv(F.substring(noise, i % 63 * 2 + 1, F.lit(4)), 16, 10).cast("int")
        one = lambda letters: F.substring(F.lit(letters), at % len(letters) + 1, F.lit(1))
        sort = lambda script: F.when(F.lit(script[0]).contains(old), one(script[0])).otherwise(one(script[1]))
        cyrillic, greek = old.rlike(r"\p{IsCyrillic}"), old.rlike(r"\p{IsGreek}")
        new = (F.when(form == "K", old).when(form == "A", "1").when(form == "B", one("123456789")).when(form == "H", one("abcdef"))
               .when(form == "F", F.when(cyrillic, "а").when(greek, "α").otherwise("a"))
               .when(form == "M", F.when(cyrillic, one("внр")).when(greek, "ς").otherwise(one("nrs")))
               .when(old.rlike(r"\p{N}"), one("0123456789")).when(cyrillic, sort(CYRILLIC)).when(greek, sort(GREEK))
               .when(old.rlike("[aeiouyà-æè-ïò-öù-ü]"), one(VOWELS)).otherwise(one(CONSONANTS)))
        # A short form may be used up: from the fourth draw on, the surrogate grows.
        longer = (F.col("attempt") - 3 >= i) & (form != "K")
        return F.when(longer, F.concat(new, F.when(old.rlike(r"\p{N}"), one("0123456789")).otherwise(one(VOWELS)))).otherwise(new)

    pairs = F.zip_with(_characters("core"), _characters("template"), lambda old, form: F.struct(old.alias("old"), form.alias("form")))
    # As the only element of an array, the hash is worked out once and not again for each letter.
    letters = F.transform(F.array(hashed), lambda noise: F.transform(pairs, lambda pair, i: letter(noise, pair, i)))[0]
    body = F.slice(letters, F.lit(1), F.size(letters) - 1)
    valid = F.filter(F.array(*map(F.lit, "0123456789")), lambda d: F.call_function("luhn_check", F.concat(F.array_join(body, ""), d)))
    checked = (F.col("kind") == "number") & F.call_function("luhn_check", "core")
    return F.when(checked, F.concat(body, F.slice(valid, 1, 1))).otherwise(letters)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``kind``, ``key`` and ``letters`` for every different entity, with no two surrogates alike
    and none like a real entity."""
    def drawn(df: DataFrame) -> DataFrame:
        return stored(df.withColumn("letters", _surrogate(secret)).withColumn("made", F.array_join("letters", "")), "surrogates")

    named = drawn(entities.select("kind", "key").distinct().withColumns(
        {"core": _plain(F.col("key")), "template": _template(), "attempt": F.lit(0)}))
    real = named.select(F.col("core").alias("made")).distinct().withColumn("_real", F.lit(1))
    while True:
        order = F.row_number().over(Window.partitionBy("made").orderBy("attempt", "kind", "key"))
        compared = named.withColumn("_again", order > 1).join(real, "made", "left")
        compared = compared.withColumn("_again", F.col("_again") | F.col("_real").isNotNull())
        if compared.where("_again").isEmpty():
            return named.select("kind", "key", "letters")
        named = drawn(compared.withColumn("attempt", F.col("attempt") + F.col("_again").cast("int")).drop("_again", "_real"))


def _written_like(entity: Column, letters: Column) -> Column:
    """``letters`` in the layout and letter case of ``entity``; what they leave over at its start stays."""
    old = _characters(entity, LETTER)
    spare = F.greatest(F.size(old) - F.size(letters), F.lit(0))
    new = F.zip_with(old, F.concat(F.slice(old, F.lit(1), spare), letters), lambda o, n: F.when(o.rlike(r"\p{Lu}"), F.upper(n)).otherwise(n))
    return F.array_join(F.zip_with(F.split(entity, LETTER, -1), new, lambda gap, n: F.concat(gap, F.coalesce(n, F.lit("")))), "")


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of them in ``_replaced``.

    Texts without entities, empty and null ones stay as they are. Equal texts are
    searched once and stay equal.
    """
    found = stored(_found(docs), "entities")
    mentions = stored(_mentions(found), "mentions")
    names = assign_surrogates(mentions, secret)
    new = (mentions.join(names, ["kind", "key"])
           .groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("pos", _written_like(F.col("entity"), F.col("letters")).alias("new")))).alias("new")))
    pieces = F.zip_with("gaps", "new.new", lambda gap, put: F.concat(gap, F.coalesce(put, F.lit(""))))
    texts = found.join(new, "digest").select(F.col("digest").alias("_digest"), F.array_join(pieces, "").alias("_new"), F.size("new").alias("_replaced"))
    has = _has_entity()
    changed = (docs.where(has).withColumn("_digest", F.sha2("text", 256)).join(texts, "_digest")
               .withColumn("text", F.col("_new")).select(*docs.columns, "_replaced"))
    return docs.where(~has).withColumn("_replaced", F.lit(0)).unionByName(changed)
