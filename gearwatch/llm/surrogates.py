"""Replacing personal data in texts by keyed stand-ins of the same kind.
Everything runs as built-in Spark expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.session import materialize

# Forms of address and the gender they tell.
TITLES = {
    "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|госпожа|г-жа|Κυρία",
    "m": "Mr|Herr|Monsieur|Señor|Sr|Signor|господин|г-н|Κύριος",
    "n": "Dr|Prof",
}
TITLE = rf"(?:{'|'.join(TITLES.values())})\.? (?:(?:Dr|Prof)\.? )*"
NAME_WORD = r"\p{Lu}[\p{L}'’-]+"
# Calling codes of countries: one digit, the two-digit ones, or three digits.
COUNTRY_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
HEX = "[0-9A-Fa-f]{1,4}"
IPV6 = rf"(?<![\w:])[0-9A-Fa-f]{{4}}(?:(?::{HEX}){{7}}|(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![\w:])"
IPV4 = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
SECRET_LABEL = r"(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"

# What counts as personal data, in order of precedence. Each pattern begins
# where a word or number begins.
PATTERNS = {
    "secret": rf"\b{SECRET_LABEL}(?=[A-Za-z+/_-]*\d)[A-Za-z0-9+/_-]{{8,}}|\b(?:AKIA|ASIA)[A-Z0-9]{{16}}\b",
    "email": r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "name": rf"\b{TITLE}{NAME_WORD}(?: {NAME_WORD}){{0,2}}",
    "address": rf"(?<![\d.]){IPV4}(?!\.?\d)|{IPV6}",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d.+-])[3-6]\d{3}([ -]?)\d{4}(?:[ -]?\d{4}){1,2}(?:[ -]?\d{1,4})?(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+(.-])(?:\+\d{1,3}(?:[ .-]?\(?\d{1,5}\)?){2,5}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?![\w-])",
}
# A text without any of these has no match.
HINT = rf"[\d@]|\b(?:{'|'.join(TITLES.values())})\b"
ENTITY = "|".join(p.replace("([ -]?)", "[ -]?") for p in PATTERNS.values())

# Letters for made-up names in each script, and endings by gender.
SCRIPTS = {
    "latin": ("bdfgklmnprstvz", "aeiou", {"f": "a", "m": "o", "s": "er"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"f": "а", "m": "ий", "s": "ко"}),
    "greek": ("βγδζθκλμνπρστ", "αειου", {"f": "α", "m": "ος", "s": "ου"}),
}
ATTEMPTS = 40


def _stream(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)


def _pick(options: str, at: Column | int) -> Column:
    """One character of ``options``, chosen by the digits of ``_hex`` from ``at`` on."""
    number = F.conv(F.substring(F.col("_hex"), at, 4), 16, 10).cast("int")
    return F.substring(F.lit(options), number % len(options) + 1, F.lit(1))


def _same_classes(text: Column, letters: str = "bcdfghjklmnprstv") -> Column:
    """``text`` with each digit and ASCII letter replaced by one of its class."""
    hexa = "0123456789abcdef"
    digits, lower = F.translate("_hex", hexa[10:], "135790"), F.translate("_hex", hexa, letters)

    def one(c: Column, i: Column) -> Column:
        at = i % 64 + 1
        return (F.when(c.between("0", "9"), F.substring(digits, at, F.lit(1)))
                .when(c.between("a", "z"), F.substring(lower, at, F.lit(1)))
                .when(c.between("A", "Z"), F.upper(F.substring(lower, at, F.lit(1))))
                .when(c.rlike(r"\p{L}"), F.substring(lower, at, F.lit(1))).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _digits(size: Column) -> Column:
    return F.substring(F.translate("_hex", "abcdef", "246813"), F.lit(1), size)


def _luhn(body: Column) -> Column:
    """``body`` with the check digit that card numbers end in."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(body, -i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(body)), F.lit(0), add)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _made_up_name(script: str) -> Column:
    consonants, vowels, endings = SCRIPTS[script]
    syllables = [F.concat(_pick(consonants, 1 + 6 * i), _pick(vowels, 4 + 6 * i)) for i in range(9)]
    some = F.array_join(F.slice(F.array(*syllables), 1, F.least(F.lit(9), F.col("attempt") + 2)), "")
    ending = reduce(lambda c, g: c.when(F.col("role") == g, endings[g]), ("f", "m"), F.when(F.col("role") == "s", endings["s"]))
    return F.concat(some, _pick(consonants, 58), ending)


def _stand_in(key: str) -> Column:
    """The stand-in for ``value`` of ``kind``, in the value's plain form."""
    size = F.length("value")
    octets = [F.conv(F.substring("_hex", 2 * i + 1, 2), 16, 10).cast("int") for i in range(4)]
    local, domain = F.substring_index("value", "@", 1), F.substring_index("value", "@", -1)
    longer = F.when(F.col("attempt") > 0, F.substring(F.translate("_hex", "0123456789", "ghjklmnprs"), -6, 6)).otherwise("")
    host = F.substring(F.translate(_stream(key, F.lit("domain"), domain), "0123456789", "ghjklmnprs"), 1, 12)
    label = F.regexp_extract("value", rf"^(?:{SECRET_LABEL}|AKIA|ASIA)", 0)
    secret = F.substring(F.col("value"), F.length(label) + 1, size)
    hexadecimal = F.substring(F.repeat("_hex", F.expr("cast(length(value) div 64 + 1 as int)")), F.lit(1), F.length(secret))
    return (
        F.when(F.col("kind") == "email", F.concat(_same_classes(local), longer, F.lit("@"), host, F.lit(".example")))
        # These addresses are reserved, for documents or as a whole, and reach nobody.
        .when((F.col("kind") == "address") & F.col("value").contains(":"),
              F.concat(F.lit("2001:db8:"), F.array_join(F.array(*[F.substring("_hex", 4 * i + 1, 4) for i in range(6)]), ":")))
        .when(F.col("kind") == "address", F.concat_ws(".", (240 + octets[0] % 16).cast("string"), *(o.cast("string") for o in octets[1:])))
        .when(F.col("kind") == "card", _luhn(F.concat(F.substring("value", 1, 1), _digits(size - 2))))
        .when(F.col("kind") == "social", F.concat(F.lit("9"), _digits(F.lit(8))))
        .when(F.col("kind") == "phone", F.concat((octets[-1] % 8 + 2).cast("string"), _digits(size - 1)))
        .when(F.col("kind") == "account", F.concat(F.substring("value", 1, 2), _same_classes(F.substring(F.col("value"), F.lit(3), size))))
        .when(F.col("kind") == "secret", F.concat(label, F.when(secret.rlike("^[0-9a-f]+$"), hexadecimal).otherwise(_same_classes(secret))))
        .when(F.col("script") == "cyrillic", _made_up_name("cyrillic"))
        .when(F.col("script") == "greek", _made_up_name("greek"))
        .otherwise(_made_up_name("latin")))


def _parts(mention: Column) -> Column:
    """What a mention refers to, in plain form: one value, or each word of a name.
    Different spellings of one phone number, card or address have one value. The role
    of a family name is s, that of a given name the gender that its title tells."""
    def part(kind: str, written: Column, role: Column | str = "", script: Column | str = "") -> Column:
        role, script = (F.lit(x) if isinstance(x, str) else x for x in (role, script))
        value = F.lower(written) if kind == "name" else written
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), role.alias("role"), script.alias("script"), written.alias("written"))

    digits = F.regexp_replace(mention, r"\D", "")
    # Without the country code, which each mention keeps as it has it.
    national = F.regexp_replace(F.regexp_replace(mention, r"[^\d+]", ""), rf"^\+{COUNTRY_CODE}(?=\d{{4}})|\+", "")
    whole = {"secret": mention, "email": F.lower(mention), "address": F.lower(mention), "account": F.replace(mention, F.lit(" "), F.lit("")),
             "card": digits, "number": digits, "social": digits, "phone": national}
    names = F.split(F.regexp_replace(mention, f"^{TITLE}", ""), " ")
    first = F.element_at(names, 1)
    told = F.when(mention.rlike(rf"^(?:{TITLES['f']})\b"), "f").when(mention.rlike(rf"^(?:{TITLES['m']})\b"), "m").otherwise("")
    script = F.when(first.rlike(r"\p{IsCyrillic}"), "cyrillic").when(first.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    words = F.transform(names, lambda w, i: part("name", w, F.when(i == F.size(names) - 1, "s").otherwise(told), script))
    matched = [(kind, mention.rlike(f"^(?:{pattern})$")) for kind, pattern in PATTERNS.items()]
    # A long number whose check digit is wrong is no card.
    is_number = mention.rlike(f"^(?:{PATTERNS['card']})$") & (_luhn(F.left(digits, F.length(digits) - 1)) != digits)
    matched.insert([kind for kind, _ in matched].index("card"), ("number", is_number))
    return reduce(lambda c, m: c.when(m[1], words if m[0] == "name" else F.array(part(m[0], whole[m[0]]))),
                  matched[1:], F.when(matched[0][1], F.array(part("secret", mention)))).otherwise(F.array(part("phone", whole["phone"])))


def _in_format(mention: Column, value: Column) -> Column:
    """A stand-in's digits or characters set into the mention's punctuation, from the right."""
    def one(c: Column, i: Column) -> Column:
        after = F.length(F.regexp_replace(F.substring(mention, i + 2, F.length(mention)), "[^0-9A-Za-z]", ""))
        return F.when(c.rlike("[0-9A-Za-z]") & (after < F.length(value)), F.substring(value, F.length(value) - after, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(mention, ""), one), "")


def assign_stand_ins(values: DataFrame, key: str) -> DataFrame:
    """A stand-in for each of the distinct ``values`` (kind, value, role, script).

    No two values of a kind share a stand-in, and none equals a value that
    occurs in the corpus. Values that would clash try again with other digits.
    """
    known = values.select("kind", F.col("value").alias("stand_in"))
    left, done = values, []
    for attempt in range(ATTEMPTS):
        tried = left.withColumn("attempt", F.lit(attempt)).withColumn(
            "_hex", _stream(key, F.col("kind"), F.col("value"), F.col("attempt").cast("string"))
        ).withColumn("stand_in", _stand_in(key)).drop("_hex", "attempt")
        taken = reduce(DataFrame.unionByName, (d.select("kind", "stand_in") for d in done), known)
        free = tried.join(taken, ["kind", "stand_in"], "left_anti")
        chosen = free.groupBy("kind", "stand_in").agg(F.min(F.struct("value", "role", "script")).alias("first")).select(
            "kind", "first.*", "stand_in")
        done.append(materialize(chosen, "stand-ins"))
        left = materialize(left.join(done[-1], ["kind", "value", "role", "script"], "left_anti"), "clashing-values")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, done)
    raise ValueError("there are more distinct values of one kind than stand-ins in its format")


def _settle_roles(parts: DataFrame) -> DataFrame:
    """``parts`` with one role and script for each name in the whole corpus: that of a
    family name if it never is a given one, else the gender that most titles tell, or
    without titles the name's ending."""
    told = {role: F.count_if(F.col("role") == role) for role in ("f", "m", "")}
    ending = F.when(F.col("value").rlike("[aаα]$"), "f").otherwise("m")
    role = F.when(told["f"] + told["m"] + told[""] == 0, "s").when(told["f"] > told["m"], "f").when(told["f"] < told["m"], "m").otherwise(ending)
    names = parts.where("kind = 'name'")
    settled = names.groupBy("value").agg(role.alias("role"), F.max("script").alias("script"))
    return parts.where("kind != 'name'").unionByName(names.drop("role", "script").join(settled, "value"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with personal data in the
    text replaced by stand-ins that look alike.

    Replaced are e-mail and IP addresses, phone, card, account and social
    security numbers, passwords and access keys, and names after a form of
    address. The words of such a name are replaced wherever else the same text has
    them; a name that never follows a form of address stays. With one ``key``, the same
    name or number gets the same stand-in in every document, in the format of each
    mention; names keep their gender and script, phone numbers their country code, card
    numbers a valid check digit. Without the key, a stand-in does not lead back to the
    original.

    All rows are kept, equal ones too, and all other columns whatever their names. Texts without personal data, null and
    empty texts stay as they are, and only the others are shuffled.
    """
    has_any = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))
    mentions = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    found = materialize(docs.where(has_any).select(F.xxhash64("text").alias("_hash"), F.length("text").alias("_size"), mentions.alias("mentions"))
                        .dropDuplicates(["_hash", "_size"]), "mentions")
    placed = found.select("_hash", "_size", F.posexplode("mentions").alias("at", "mention"))
    distinct = placed.select("mention").distinct()
    parts = materialize(_settle_roles(distinct.select("mention", F.posexplode(_parts(F.col("mention"))).alias("at", "part"))
                                      .select("mention", "at", "part.*").where("kind != 'number'")), "mention-parts")
    stand_ins = assign_stand_ins(parts.select("kind", "value", "role", "script").distinct(), key)
    word = F.when(F.col("kind") == "name", F.initcap("stand_in")).otherwise(F.col("stand_in"))
    written = parts.join(stand_ins, ["kind", "value", "role", "script"]).groupBy("mention", "kind").agg(
        F.array_sort(F.collect_list(F.struct("at", "written", word.alias("word")))).alias("words")
    ).withColumn("stand_in", F.array_join(F.col("words.word"), " "))
    text = (F.when(F.col("kind") == "name", F.concat(F.regexp_extract("mention", f"^{TITLE}", 0), "stand_in"))
            .when(F.col("kind").isin("email", "address", "secret"), F.col("stand_in"))
            .otherwise(_in_format(F.col("mention"), F.col("stand_in"))))
    names = F.when(F.col("kind") == "name", F.transform("words", lambda w: F.struct(w["written"].alias("written"), w["word"].alias("word"))))
    replaced = materialize(written.select("mention", text.alias("stand_in"), names.alias("names")), "written-stand-ins")
    written_or_kept = F.struct("at", F.coalesce("stand_in", "mention").alias("text"))
    by_text = placed.join(replaced, "mention", "left").groupBy("_hash", "_size").agg(
        F.transform(F.array_sort(F.collect_list(written_or_kept)), lambda p: p["text"]).alias("_stand_ins"),
        F.array_distinct(F.flatten(F.collect_list("names"))).alias("_names"))
    between = F.split("_row.text", ENTITY, -1)
    rebuilt = F.array_join(F.flatten(F.zip_with(between, "_stand_ins", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")

    def elsewhere(text: Column, name: Column) -> Column:
        alone = F.concat(F.lit(r"(?<![\p{L}\p{N}_])"), name["written"], F.lit(r"(?![\p{L}\p{N}_])"))
        return F.regexp_replace(text, alone, name["word"])

    changed = docs.where(has_any).select(F.struct("*").alias("_row"), F.xxhash64("text").alias("_hash"), F.length("text").alias("_size")).join(
        by_text, ["_hash", "_size"]).select(F.col("_row").withField("text", F.aggregate("_names", rebuilt, elsewhere)).alias("_row"))
    return docs.where(~has_any).unionByName(changed.select("_row.*"))
