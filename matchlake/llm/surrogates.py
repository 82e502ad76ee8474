"""Personal data in documents, replaced by keyed surrogates of the same kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.session import materialize

#: Forms of address, which tell a name and its gender, and titles, which tell a name only.
MALE = ("Mr", "MR", "Herr", "HERR", "Monsieur", "Señor", "Signor", "господин")
FEMALE = ("Mrs", "MRS", "Ms", "MS", "Miss", "Frau", "FRAU", "Madame", "Señora", "Signora", "госпожа")
TITLES = ("Dr", "DR", "Prof", "Professor", "Doktor")
#: Names that are also words of the calendar; alone, they are taken for those.
CALENDAR = ("April", "May", "June", "August", "Mai", "Juni", "Monday", "Friday", "Sunday", "Sommer", "Winter")
#: A word of a name, also with an apostrophe or hyphen inside, and what may stand before the
#: last one: other such words, initials and particles.
NAME = r"\p{Lu}(?:['’](?=\p{Lu})|\p{L})+(?:-\p{Lu}\p{L}+)*"
PARTICLES = r"(?:von|van|der|den|de|del|della|di|da|du|la|le|zu|zur|vom)"
PERSON = rf"(?:(?:\p{{Lu}}\.|{PARTICLES}|{NAME}) ){{0,3}}{NAME}"

#: Telephone numbers: with a country code, in any groups; as written in North America, where
#: no group of three starts with 0 or 1; and as written in Germany, France and Spain.
PHONES = (
    r"(?<!\w)(?:\+|(?<![.,])00)(?:1(?:[ .()-]{0,2}[0-9]){10}|[2-9](?:[ ./()-]{0,2}[0-9]){7,14})(?!\w)",
    r"(?<![\w.,-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}(?![\w-]| ?(?:[mck]?m|k?g|ml|l|%|€|\$)(?!\w))",
    r"(?<![\w.,])(?<![0-9][ -])0[1-9](?:[ .-]?[0-9]{2}){4}(?!\w)",
    r"(?<![\w.,])(?<![0-9][ -])(?:\(0[1-9][0-9]{1,3}\)|0[1-9][0-9]{1,3})(?: ?[/-] ?| )?[0-9]{2,8}(?:[ -]?[0-9]{2,5}){1,3}(?!\w)",
    r"(?<![\w.,])(?<![0-9][ -])[6-9][0-9](?:[0-9] [0-9]{2}| [0-9]{3})(?: [0-9]{2}){2}(?!\w)",
)


def _addressed(forms: tuple[str, ...]) -> str:
    """A name after one of ``forms``, between which and the name titles may stand."""
    return rf"(?<!\p{{L}})(?:{'|'.join(forms)})\.? (?:(?:{'|'.join(TITLES)})\.? )*{PERSON}"


#: What is looked for, by kind, in order of preference where two would match.  The words
#: that introduce a secret or a name belong to the match and stay in the text.  Numbers of
#: books are none of cards.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]++@[\w-]+(?:\.[\w-]+)+",
    "ip": r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    "card": r"(?<![\w-])(?!97[89](?:[ -]?[0-9]){10}(?![ -]?[0-9]))[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}(?:[ -]?[0-9]{1,3})?|[ -][0-9]{6}[ -][0-9]{4,5})(?![\w-])",
    "phone": "|".join(PHONES),
    "access": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "secret": r"(?<!\w)(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[\w+/.-]{8,}",
    "male": _addressed(MALE),
    "female": _addressed(FEMALE),
    "person": _addressed(TITLES),
}
PEOPLE = ("male", "female", "person")
#: Every entity holds a digit, an at sign or an assignment, or follows a form of address.
HINT = "[0-9@=:]|" + "|".join((*MALE, *FEMALE, *TITLES))
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
LEAD = {
    "access": "^AKIA",
    "secret": r"^\w+\s*[=:]\s*[\"']?",
} | {kind: rf"^(?:(?:{'|'.join((*MALE, *FEMALE, *TITLES))})\.? )+" for kind in PEOPLE}
#: Letters in which names are made up, by script: consonants and vowels in turn.
SYLLABLES = {
    "latin": ("bdfgklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "greek": ("βγδκλμνπρστ", "αειου"),
}


def _kind(entity: Column) -> Column:
    """The first kind whose pattern the whole entity has."""
    return F.coalesce(*(F.when(entity.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()))


def _lead(kind: Column, entity: Column) -> Column:
    """The words that introduce an entity and stay as they are."""
    found = [F.when(kind == k, F.regexp_extract(entity, pattern, 0)) for k, pattern in LEAD.items()]
    return F.coalesce(*found, F.lit(""))


def _random(place: Column, below: Column | int) -> Column:
    """A number under ``below`` from the keyed digest ``_digest``, for one place of an entity."""
    digits = F.substring(F.sha2(F.concat_ws("|", "_digest", place.cast("string")), 256), 1, 8)
    return F.pmod(F.conv(digits, 16, 10).cast("long"), below if isinstance(below, Column) else F.lit(below)).cast("int")


def _pick(letters: str | Column, place: Column) -> Column:
    letters = F.lit(letters) if isinstance(letters, str) else letters
    return F.substring(letters, _random(place, F.length(letters)) + 1, F.lit(1))


def _same_format(text: Column) -> Column:
    """``text`` with each digit, letter and hexadecimal letter replaced by one of its sort."""
    characters = F.transform(
        F.split(text, ""),
        lambda c, i: F.when(c.rlike("[0-9]"), _random(i, 10).cast("string"))
        .when(c.rlike("[a-f]"), _pick("abcdef", i))
        .when(c.rlike("[g-z]"), _pick("ghijkmnpqrstuvwxyz", i))
        .when(c.rlike("[A-Z]"), _pick("ABCDEFGHJKLMNPQRSTUVWXYZ", i))
        .otherwise(c),
    )
    return F.array_join(characters, "")


def _luhn(number: Column) -> Column:
    """The Luhn sum of a card number, modulo 10."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), "")).cast("array<int>")
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + d) % 10


def _name(word: Column, gendered: Column) -> Column:
    """A made-up name word in the script of ``word``; given names end as is usual for the
    gender, others in a consonant."""
    made = []
    for script, (consonants, vowels) in SYLLABLES.items():
        syllables = F.transform(
            F.sequence(F.lit(1), 3 + F.col("attempt")), lambda i: F.concat(_pick(consonants, i), _pick(vowels, i + 100))
        )
        female, male, other = vowels[0], vowels[3], consonants[7]
        end = F.when(gendered == "female", female).when(gendered == "male", male).otherwise(other)
        stem = F.array_join(syllables, "")
        made.append((script, F.initcap(F.concat(F.substring(stem, F.lit(1), F.length(stem) - 1), end))))
    latin, cyrillic, greek = (name for _, name in made)
    name = F.when(word.rlike(r"\p{IsCyrillic}"), cyrillic).when(word.rlike(r"\p{IsGreek}"), greek).otherwise(latin)
    return F.when(word == F.upper(word), F.upper(name)).otherwise(name)


def _surrogate(kind: Column, value: Column) -> Column:
    """A candidate for one value, from ``_digest`` and ``attempt``."""
    email = F.concat(_same_format(F.substring_index(value, "@", 1)), F.lit("@"), _pick("abcdefgh", F.lit(1)), _random(F.lit(2), 10**6), F.lit(".example.org"))
    # Addresses from 240 on are reserved and belong to nobody.
    ip = F.concat_ws(".", 240 + _random(F.lit(1), 16), _random(F.lit(2), 256), _random(F.lit(3), 256), _random(F.lit(4), 256))
    card = _same_format(value)
    stem = F.substring(card, F.lit(1), F.length(card) - 1)
    check = F.pmod(_luhn(value) - _luhn(F.concat(stem, F.lit("0"))), F.lit(10))
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", ip)
        .when(kind == "card", F.concat(stem, check.cast("string")))
        .when(kind.isin(*PEOPLE, "surname"), _name(value, kind))
        .otherwise(_same_format(value))
    )


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``values(kind, value)`` with a ``surrogate`` for each distinct row.

    A surrogate follows from the key, the kind, the value and the number of attempts, so
    reruns agree.  Attempts are repeated until no two values of the table share a
    surrogate and none equals a value that occurs: of values that meet, the smallest
    keeps its surrogate.
    """
    waiting = materialize(values.distinct(), "entities")
    real = waiting.select(F.col("value").alias("surrogate")).distinct()
    done, attempt = None, 0
    while True:
        secret = F.sha2(F.concat(F.lit(key), F.sha2(F.concat_ws("|", F.lit(key), F.lit(attempt), "kind", "value"), 256)), 256)
        tried = waiting.withColumns({"_digest": secret, "attempt": F.lit(attempt)})
        tried = materialize(tried.select("kind", "value", _surrogate(F.col("kind"), F.col("value")).alias("surrogate")), "tries")
        first = tried.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("first"))
        free = first.join(real, "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        given = materialize(free.select("first.kind", "first.value", "surrogate"), "surrogates")
        done = given if done is None else done.union(given)
        waiting = materialize(waiting.join(given, ["kind", "value"], "left_anti"), "entities")
        if waiting.isEmpty():
            return done
        attempt += 1


def _parts(entity: Column) -> Column:
    """What an entity consists of: ``(kind, value)``, where kind is null for what stays."""
    kind = _kind(entity)
    lead = _lead(kind, entity)
    value = F.substring(entity, F.length(lead) + 1, F.length(entity))
    stays = F.lit(None).cast("string")
    part = lambda kind, value: F.struct(kind.alias("kind"), value.alias("value"))
    words = F.split(value, " ")
    # The last word is the surname; initials and particles stay.
    named = lambda word, i: F.when(word.rlike(rf"^(?:\p{{Lu}}\.|{PARTICLES})$"), stays).when(i == F.size(words) - 1, "surname").otherwise(kind)
    name = F.flatten(F.transform(words, lambda word, i: F.array(part(stays, F.when(i > 0, " ").otherwise("")), part(named(word, i), word))))
    return F.when(kind.isin(*PEOPLE), F.concat(F.array(part(stays, lead)), name)).otherwise(F.array(part(stays, lead), part(kind, value)))


def _names(entities: Column) -> Column:
    """The distinct ``(kind, value)`` of the words of all addressed names."""
    addressed = F.filter(entities, lambda e: e.rlike(f"^(?:{'|'.join(PATTERNS[kind] for kind in PEOPLE)})$"))
    return F.array_distinct(F.filter(F.flatten(F.transform(addressed, _parts)), lambda part: part["kind"].isNotNull()))


def _mentions(names: Column) -> Column:
    """A pattern for the names wherever they stand, also before a genitive "s", but for those
    that are words of the calendar; null without names."""
    words = F.array_except(F.transform(names, lambda name: name["value"]), F.array(*map(F.lit, CALENDAR)))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?:"), F.array_join(words, "|"), F.lit(r")(?=s?(?![\p{L}\p{N}_]))"))
    return F.when(F.size(words) > 0, pattern)


def _searched(texts: DataFrame) -> DataFrame:
    """``texts`` with all mentions of the names in them among their ``entities``, or null without any."""
    some = F.when(F.size("entities") > 0, F.col("entities"))
    named = texts.withColumn("entities", some).withColumn("names", _names(F.col("entities"))).withColumn("mentions", _mentions(F.col("names")))
    again = F.regexp_extract_all("text", F.concat(F.lit(f"{ANY}|"), "mentions"), F.lit(0))
    return named.withColumn("entities", F.coalesce(again, "entities"))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text`` and ``replaced``, the number of e-mail
    and IP addresses, account, card and telephone numbers, secrets and names in it that
    gave way to a surrogate.  Names are found by a form of address or a title, and then wherever
    the same document has them; initials and particles such as "von" stay.

    A value has the same surrogate wherever it occurs, and different values have
    different ones, so references stay traceable.  Surrogates keep the format (digits,
    letters, separators, a valid check digit), and names their gender and script.  Rows that
    repeat an id or have none are documents of their own; a null text stays null, and all else in a text
    stays as it is.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    entities = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    row = F.xxhash64("doc_id", "text").alias("row")
    # Stored with their entities, texts without any need not move, nor be searched again.
    texts = materialize(_searched(texts.withColumn("entities", entities)), "searched-texts")
    with_any = texts.where("entities is not null")
    found = with_any.select("doc_id", row, "entities", "names", "mentions").distinct()
    parts = found.select("doc_id", "row", "names", "mentions", F.posexplode("entities").alias("place", "entity"))
    parts = parts.select("doc_id", "row", "names", "mentions", "place", F.posexplode(_parts(F.col("entity"))).alias("within", "part"))
    # A word that is a surname somewhere in the document is one where it stands alone.
    name = F.array_max(F.filter("names", lambda name: name["value"] == F.col("part.value")))["kind"]
    first = F.when((F.col("place") == 0) & (F.col("within") == 0), F.col("mentions"))
    parts = parts.select(
        "doc_id", "row", "place", "within", F.coalesce("part.kind", name).alias("kind"), "part.value", first.alias("mentions")
    )
    parts = materialize(parts, "entity-parts")
    given = assign_surrogates(parts.where("kind is not null").select("kind", "value"), key)
    new = parts.join(given, ["kind", "value"], "left").select(
        F.col("doc_id").alias("_doc"), F.col("row").alias("_row"), "place", "within", F.coalesce("surrogate", "value").alias("new"), "mentions"
    )
    new = new.groupBy("_doc", "_row").agg(
        F.sort_array(F.collect_list(F.struct("place", "within", "new"))).alias("new"), F.max("mentions").alias("mentions")
    )
    joined = with_any.select("doc_id", "text").join(new, F.col("doc_id").eqNullSafe(F.col("_doc")) & (row == F.col("_row")))
    between = F.transform(F.split("text", F.concat_ws("|", F.lit(ANY), "mentions"), -1), lambda gap, i: F.struct((i - 1).alias("place"), F.lit(9).alias("within"), gap.alias("new")))
    pieces = F.sort_array(F.concat(between, "new"))
    text = F.array_join(F.transform(pieces, lambda p: p["new"]), "")
    replaced = joined.select("doc_id", text.alias("text"), (F.array_max("new")["place"] + 1).alias("replaced"))
    return replaced.union(texts.where("entities is null").select("doc_id", "text", F.lit(0)))
