"""Personal details in texts, replaced by surrogates of the same kind.

Addresses, numbers, credentials and names behind a title are found by pattern. Each distinct
detail gets one surrogate for the whole corpus, drawn with a secret key: numbers keep their
length and punctuation, names their gender and script. Surrogates that two details share, or
that exist as a real detail, are drawn again. A detail reads the same wherever it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.workspace import staged

# Titles before a name, by gender.
TITLES = {
    "m": ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sir", "Господин", "Κύριος"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Señora", "Señorita", "Госпожа", "Κυρία"],
    "": ["Dr", "Prof"],
}
# Syllables of made-up names by script, and endings of given names by gender.
SCRIPTS = {
    "Cyrillic": (["ва", "ми", "ле", "ро", "да", "ни", "со", "ка", "те", "ри", "бо", "ла", "ма", "зе", "ви", "по"],
                 {"m": ["слав", "мир", "тор", "ан"], "f": ["на", "ия", "ла", "ра"], "": ["и", "е"]}),
    "Greek": (["να", "μι", "λε", "ρο", "δα", "νι", "σο", "κα", "τε", "ρι", "πο", "λα", "μα", "ζε", "βι", "φι"],
              {"m": ["ος", "ης", "ας", "ων"], "f": ["α", "η", "ια", "ινη"], "": ["ι", "ε"]}),
    "Latin": (["va", "mi", "le", "ro", "da", "ni", "so", "ka", "te", "ri", "bo", "la", "ma", "ze", "vi", "po"],
              {"m": ["bert", "rik", "ton", "an"], "f": ["na", "lia", "ra", "tte"], "": ["i", "e"]}),
}
NAME = rf"(?:{'|'.join(t for titles in TITLES.values() for t in titles)})\.?(?: \p{{Lu}}[\p{{L}}'’-]+){{1,3}}"
EMAIL = r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+)+"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
NUMBERS = [
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}",  # international phone numbers
    r"\(\d{3}\) ?\d{3}[ .-]\d{4}", r"\d{3}[.-]\d{3}[.-]\d{4}",  # national ones
    r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}", r"\d{13,19}",  # payment cards
    r"\d{3}-\d{2}-\d{4}",  # social security numbers
    r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",  # bank accounts
    r"[0-9a-f]{32,128}", r"[0-9A-F]{32,128}",  # tokens and keys
]
DETAIL = rf"(?<![\p{{L}}\p{{N}}._%+-])(?:{'|'.join([EMAIL, ADDRESS, *NUMBERS, NAME])})(?![\p{{L}}\p{{N}}])"
FOUND = "array<struct<kind:string,value:string,gender:string>>"


def _kind(detail: Column) -> Column:
    return (F.when(detail.contains("@"), "email").when(detail.rlike(rf"^{ADDRESS}$"), "address")
            .when(detail.rlike(rf"^{NAME}$"), "name").when(detail.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), "token").otherwise("number"))


def _value(detail: Column) -> Column:
    """The detail without what may differ between mentions: case and, in numbers, punctuation."""
    plain = _kind(detail).isin("email", "address")
    return F.lower(F.when(plain, detail).otherwise(F.regexp_replace(detail, r"[^\p{L}\p{N}]", "")))


def _name_kind(place: Column, words: Column) -> Column:
    """The first of several names behind a title is a given name, all others are family names."""
    return F.when((place == 1) & (F.size(words) > 2), "given").otherwise("family")


def _parts(detail: Column) -> Column:
    """What gets a surrogate of its own: each word of a name, any other detail as a whole."""
    words = F.split(detail, " ")
    title = F.regexp_replace(words[0], r"\.$", "")
    gender = F.when(title.isin(TITLES["m"]), "m").when(title.isin(TITLES["f"]), "f").otherwise("")
    names = F.transform(words, lambda w, i: F.struct(_name_kind(i, words).alias("kind"), F.lower(w).alias("value"), gender.alias("gender")))
    whole = F.array(F.struct(_kind(detail).alias("kind"), _value(detail).alias("value"), F.lit("").alias("gender")))
    return F.when(_kind(detail) == "name", F.slice(names, F.lit(2), F.size(names))).otherwise(whole).cast(FOUND)


def _draw(digest: Column, place: Column | int) -> Column:
    """A number below 65,536 from four of the digest's hexadecimal digits."""
    start = (place * 3) % 61 + 1
    return F.conv(F.substr(digest, F.lit(start) if isinstance(start, int) else start, F.lit(4)), 16, 10).cast("int")


def _alike(value: Column, digest: Column, letters: int = 26) -> Column:
    """Digits for digits and letters for letters, all else as it is."""
    def drawn(c: Column, i: Column) -> Column:
        return (F.when(c.rlike(r"^\p{N}$"), (_draw(digest, i) % 10).cast("string"))
                .when(c.rlike(r"^\p{L}$"), F.char(97 + _draw(digest, i) % letters)).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), drawn), "")


def _pick(choices: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), number % len(choices) + 1)


def _made_name(digest: Column, attempt: Column) -> Column:
    """Two syllables, one more for each attempt, and an ending by gender; family names have a third."""
    def of(syllables: list[str], endings: dict[str, list[str]]) -> Column:
        count = 2 + attempt + F.when(F.col("kind") == "family", 1).otherwise(0)
        stem = F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _pick(syllables, _draw(digest, i * 4))), "")
        given = F.when(F.col("gender") == "m", _pick(endings["m"], _draw(digest, 0))).when(
            F.col("gender") == "f", _pick(endings["f"], _draw(digest, 0))).otherwise(_pick(endings[""], _draw(digest, 0)))
        return F.initcap(F.concat(stem, F.when(F.col("kind") == "given", given).otherwise("")))
    return reduce(lambda rest, script: F.when(F.col("value").rlike(rf"\p{{Is{script}}}"), of(*SCRIPTS[script])).otherwise(rest),
                  ["Greek", "Cyrillic"], of(*SCRIPTS["Latin"]))


def _surrogate(key: str) -> Column:
    """A surrogate for the columns ``kind``, ``value``, ``gender`` and ``attempt``."""
    value, kind = F.col("value"), F.col("kind")
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, F.col("attempt")), 256)
    user, host = F.substring_index(value, "@", 1), F.substring_index(F.substring_index(value, "@", -1), ".", 1)
    address = F.concat_ws(".", 1 + _draw(digest, 0) % 223, *(_draw(digest, 4 * i) % 256 for i in (1, 2)), 1 + _draw(digest, 12) % 254)
    return (F.when(kind == "email", F.concat(_alike(user, digest), F.lit("@"), _alike(host, F.reverse(digest)), F.lit(".example.com")))
            .when(kind == "address", address).when(kind.isin("given", "family"), _made_name(digest, F.col("attempt")))
            .when(kind == "token", _alike(value, digest, 6)).otherwise(_alike(value, digest)))


def surrogates(details: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for each distinct detail; no two share a surrogate, and none is a real detail."""
    known = details.groupBy("kind", "value").agg(F.max("gender").alias("gender")).withColumn("attempt", F.lit(0))
    known = staged(known.withColumn("surrogate", _surrogate(key)))
    real = known.select("kind", F.col("value").alias("taken")).distinct()
    while True:
        owners = known.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        checked = known.join(owners, ["kind", "surrogate"]).withColumn("taken", F.lower("surrogate")).join(
            real.withColumn("exists", F.lit(True)), ["kind", "taken"], "left")
        again = (F.col("owner.value") != F.col("value")) | F.col("exists").isNotNull()
        checked = staged(checked.select("kind", "value", "gender", "attempt", "surrogate", again.alias("again")))
        if checked.where("again").isEmpty():
            return known.select("kind", "value", "surrogate")
        attempt = F.when(F.col("again"), F.col("attempt") + 1).otherwise(F.col("attempt"))
        known = staged(checked.withColumn("attempt", attempt).withColumn(
            "surrogate", F.when(F.col("again"), _surrogate(key)).otherwise(F.col("surrogate"))).drop("again"))


def _replaced(detail: Column, found: Column) -> Column:
    """The detail's surrogate in the form of this mention."""
    def known(kind: Column, value: Column, form: Column) -> Column:
        surrogate = F.try_element_at(found, F.concat(kind, F.lit(":"), value))
        return F.when(form == F.upper(form), F.upper(surrogate)).otherwise(surrogate)

    words, characters = F.split(detail, " "), F.split(known(_kind(detail), _value(detail), detail), "")
    name = F.array_join(F.transform(words, lambda w, i: F.when(i == 0, w).otherwise(known(_name_kind(i, words), F.lower(w), w))), " ")
    # The characters of a number go between its own punctuation.
    between = F.split(detail, r"[\p{L}\p{N}]", -1)
    number = F.array_join(F.zip_with(between, characters, lambda b, c: F.concat(b, F.coalesce(c, F.lit("")))), "")
    plain = known(_kind(detail), _value(detail), detail)
    return F.when(_kind(detail) == "name", name).when(_kind(detail).isin("email", "address"), plain).otherwise(number)


def replace_details(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with every personal detail in ``text_col`` replaced, all other columns as they are.

    ``key`` is the secret that surrogates are drawn with: the same key and corpus give the same
    surrogates. With ``count_col``, a column of that name counts the replaced details.

    Null and empty texts, and texts without details, stay as they are. Repeated rows are replaced
    alike. An empty table gives an empty result.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(DETAIL), F.lit(0))
    # Equal texts hold the same details, so the text's hash is enough to bring surrogates back.
    details = staged(
        docs.select(F.xxhash64(text).alias("text_key"), F.explode(F.array_distinct(F.flatten(F.transform(found, _parts)))).alias("detail"))
        .distinct().select("text_key", "detail.*"))
    known = surrogates(details, key)
    by_text = details.select("text_key", "kind", "value").distinct().join(known, ["kind", "value"]).groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat("kind", F.lit(":"), "value"), "surrogate"))).alias("found"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_key")).join(by_text, "text_key", "left")
    text = F.col(f"row.`{text_col}`")
    here = F.regexp_extract_all(text, F.lit(DETAIL), F.lit(0))
    ends = F.array_append(F.transform(here, lambda d: _replaced(d, F.col("found"))), F.lit(""))
    whole = F.array_join(F.zip_with(F.split(text, DETAIL, -1), ends, lambda a, b: F.concat(a, b)), "")
    new = {text_col: F.when(F.col("found").isNull(), text).otherwise(whole)}
    if count_col:
        new[count_col] = F.when(F.col("found").isNull(), 0).otherwise(F.size(here))
    kept = [new.pop(c).alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns]
    return rows.select(*kept, *(column.alias(c) for c, column in new.items()))
