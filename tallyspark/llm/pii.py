"""Replace personal data by made-up data of the same kind, with SQL expressions only.

Every detected entity gets a surrogate that is drawn from a secret key and the
entity itself: the same entity has the same surrogate everywhere, however it is
written.  Letters stay letters of their script, vowels stay vowels, names keep
the ending that shows their gender, numbers keep their grouping, and card
numbers their check digit.  A surrogate that another entity also drew, or that
is itself an entity of the corpus, is drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import pack, stage

#: Titles before a name.
TITLES = ("Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Don|Doña"
          "|Господин|Госпожа|Κύριος|Κυρία")
#: Numbers that may follow a phone number and are no part of it.
IP = r"\d{1,3}(?:\.\d{1,3}){3}(?![0-9]|\.[0-9])"
CARD = r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![0-9])"
ID_NUMBER = r"\d{3}-\d{2}-\d{4}(?![0-9-])"
#: Kinds of entities with the patterns that find them, the most specific first.
KINDS = {
    "email": r"[A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "ip": rf"(?<![0-9.]){IP}",
    "card": rf"(?<![0-9]){CARD}",
    "id_number": rf"(?<![0-9-]){ID_NUMBER}",
    "phone": r"(?<![0-9A-Za-z])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})"
             rf"(?:[ .-](?!{IP}|{CARD}(?![ -]\d{{4}})|{ID_NUMBER})\d{{2,4}}){{2,4}}(?![0-9])"
             r"|\+\d{8,15}(?![0-9])",
}
PATTERN = "|".join(KINDS.values())
#: A word of a name, such as Keller, KELLER or O'Brien; initials are words too, a possessive ending is not part of one.
WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’](?!(?:ll|re|ve)(?!\p{L}))[\p{L}\p{M}]{2,}+)*+"
#: Small words inside a name, which stay as they are.
PARTICLES = (r"(?:(?:v[ao]n|zu|de|del|della|di|da|do|dos|du|la|le|los|las|el|al|bin|ibn|ben|ter|ten)"
             r"(?:\s(?:der|den|dem))?[\s-]+)*+(?:[dl]['’])?")
#: A title, maybe an academic one after it, and the whole name that follows.
TITLED = (rf"(?<!\p{{L}})(?:{TITLES})\.?\s+(?:(?:Dr|Prof)\.?\s+)*+"
          rf"({PARTICLES}{WORD}(?:(?:\s+|-|(?<![\p{{L}}\p{{M}}]{{2}})\.\s*){PARTICLES}(?!(?:{TITLES})(?!\p{{L}})){WORD})*+)")
#: Signs that take each other's place: digits, and vowels and consonants of three scripts.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöüãõåæøœ", "ñçßšžčćłńśźřďťý",
             "аеиоуыэюяё", "бвгджзйклмнпрстфхцчшщъь", "αειουηωάέήίόύώ", "βγδζθκλμνξπρσςτφχψ"]
#: Letters that take the place of a letter of no alphabet above.
OTHER_LETTERS = ALPHABETS[2]
NUMBERS = ["card", "phone"]


def kind_of(value: Column) -> Column:
    """The first kind whose pattern fits the whole text; what fits none is a name."""
    kind = F.lit("name")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def pattern_for(text: Column) -> Column:
    """The pattern of all entities of a text: the fixed kinds, and each word of its titled names wherever it stands."""
    names = F.regexp_extract_all(text, F.lit(TITLED), F.lit(1))
    words = F.flatten(F.transform(names, lambda name: F.regexp_extract_all(
        name, F.lit(rf"(?<!\p{{L}}){WORD}"), F.lit(0))))
    words = F.array_distinct(F.filter(words, lambda word: F.length(word) > 1))
    name = F.concat(F.lit(r"|(?<![\p{L}\p{M}])(?=\p{Lu})(?iu:"), F.array_join(words, "|"),
                    F.lit(r")(?![\p{L}\p{M}])"))
    return F.concat(F.lit(PATTERN), F.when(F.size(words) > 0, name).otherwise(""))


def signs(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda sign: sign != "")


def drawn(seed: Column, i: Column, alphabet: str | Column) -> Column:
    """A sign of the alphabet, by seed and place."""
    alphabet = F.lit(alphabet) if isinstance(alphabet, str) else alphabet
    return F.substring(alphabet, (F.pmod(F.xxhash64(seed, i), F.length(alphabet)) + 1).cast("int"), F.lit(1))


def luhn_digit(digits: Column) -> Column:
    """The check digit that follows these digits."""
    doubled = F.transform(F.reverse(signs(digits)), lambda x, i: F.when(
        i % 2 == 1, x.cast("int")).otherwise(x.cast("int") * 2 - F.when(x.cast("int") > 4, 9).otherwise(0)))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string")


def account_number(number: Column) -> Column:
    """The account number with the check digits at its third and fourth place that the rest asks for."""
    body = F.substring(number, F.lit(5), F.length(number))
    order = signs(F.regexp_replace(F.concat(body, F.substring(number, 1, 2), F.lit("00")), " ", ""))
    left = F.aggregate(order, F.lit(0), lambda rest, sign: F.when(
        sign.rlike("[0-9]"), F.pmod(rest * 10 + sign.cast("int"), F.lit(97))).otherwise(
        F.pmod(rest * 100 + F.ascii(sign) - (ord("a") - 10), F.lit(97))))
    return F.concat(F.substring(number, 1, 2), F.lpad((98 - left).cast("string"), 2, "0"), body)


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """A made-up entity of the same kind; later attempts differ, and from the eighth on they grow longer."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, attempt), 256)
    fixed = F.when(kind == "name", F.length(entity) - 1).when(
        kind == "email", F.length(entity) - F.length(F.substring_index(entity, ".", -1)) - 1).otherwise(
        F.length(entity))

    def other(sign: Column, i: Column) -> Column:
        new = F.when(sign.rlike(r"\p{L}"), drawn(seed, i, OTHER_LETTERS)).otherwise(sign)
        for alphabet in ALPHABETS:
            new = F.when(F.instr(F.lit(alphabet), sign) > 0, drawn(seed, i, alphabet)).otherwise(new)
        new = F.when((kind == "secret"), drawn(seed, i, "0123456789abcdef")).otherwise(new)
        first = F.when(kind.isin(NUMBERS), 1).when(kind == "iban", 2).otherwise(0)
        return F.when((i < first) | (i >= fixed), sign).otherwise(new)

    changed = F.array_join(F.transform(signs(entity), other), "")
    octets = F.transform(F.split(entity, r"\."), lambda octet, i: F.when(
        F.length(octet) == 3, F.pmod(F.xxhash64(seed, i), F.lit(100)) + 100).when(
        F.length(octet) == 2, F.pmod(F.xxhash64(seed, i), F.lit(90)) + 10).otherwise(
        F.pmod(F.xxhash64(seed, i), F.lit(9)) + 1).cast("string"))
    body = F.substring(changed, F.lit(1), F.length(changed) - 1)
    longer = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(attempt / 8).cast("int")), lambda i: F.when(
        i > 0, drawn(seed, i + 1000, F.when(kind.isin("name", "email"), ALPHABETS[1]).otherwise(ALPHABETS[0])))
        .otherwise("")), "")
    return F.concat(longer, F.when(kind == "ip", F.array_join(octets, ".")).when(
        kind == "card", F.concat(body, luhn_digit(body))).when(
        kind == "iban", account_number(changed)).otherwise(changed))


def written_like(value: Column, kind: Column, new: Column) -> Column:
    """The surrogate with the grouping and the capitals of the place where the entity stood."""
    capitals = (kind == "secret") & value.rlike("[A-F]") & ~value.rlike("[a-f]")

    def sign(old: Column, i: Column) -> Column:
        before = F.substring(value, F.lit(1), i)
        at = F.when(kind.isin(NUMBERS), F.length(F.regexp_replace(before, r"\D", ""))).otherwise(i)
        now = F.substring(new, at + 1, F.lit(1))
        now = F.when(kind.isin(NUMBERS) & ~old.rlike(r"\d"), old).otherwise(now)
        return F.when(old.rlike(r"\p{Lu}") | capitals, F.upper(now)).otherwise(now)

    digits = F.when(kind.isin(NUMBERS), F.length(F.regexp_replace(value, r"\D", ""))).otherwise(F.length(value))
    rest = F.substring(new, digits + 1, F.length(new))
    return F.when(kind == "ip", new).otherwise(F.concat(F.array_join(F.transform(signs(value), sign), ""), rest))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate of its own for each (kind, entity), none of them an entity of the table or a name around the name."""
    open_ = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn_ = stage(open_.withColumn("new", surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key)),
                       "surrogates")
        shows = (F.col("kind") == "name") & F.col("new").contains(F.col("entity"))
        taken = drawn_.groupBy("kind", "new").agg(
            F.min("entity").alias("owner"), F.count("*").alias("n"), F.max(shows).alias("shows_entity"))
        real = entities.select("kind", F.col("entity").alias("new"), F.lit(True).alias("is_real"))
        clashes = stage(taken.join(real, ["kind", "new"], "left").filter("n > 1 or is_real or shows_entity"), "surrogate-clashes")
        if clashes.isEmpty():
            return drawn_.select("kind", "entity", "new")
        again = F.col("is_real") | F.col("shows_entity") | (F.col("owner") != F.col("entity"))
        open_ = drawn_.join(clashes, ["kind", "new"], "left").select(
            "kind", "entity", (F.col("attempt") + F.coalesce(again, F.lit(False)).cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card, account and id numbers, secrets, and names after a title.

    Returns ``doc`` (the input row as a struct), ``text`` with surrogates in
    place of the entities, and ``kinds``, the kind of each replaced entity in
    the order of the text.  ``key`` decides the surrogates; keep it secret.
    Phone and card numbers are the same entity however they are grouped, other
    entities whatever their capitals.  The words of a titled name are replaced
    wherever the same text has them with a capital, with or without the title;
    initials stay.  Null and empty texts stay as they are.
    """
    packed = pack(docs).withColumn("row", F.xxhash64("doc.text"))
    every = F.regexp_extract_all(F.col("doc.text"), pattern_for(F.col("doc.text")), F.lit(0))
    found = stage(packed.select("row", every.alias("found")).filter(F.size("found") > 0), "personal-data")
    found = found.dropDuplicates(["row"]).select("row", F.posexplode("found").alias("place", "value"))
    found = found.withColumn("kind", kind_of(F.col("value")))
    entity = F.when(F.col("kind").isin(NUMBERS), F.regexp_replace("value", r"\D", "")).otherwise(F.lower("value"))
    found = stage(found.withColumn("entity", entity), "entities")
    new = draw_surrogates(stage(found.select("kind", "entity").distinct(), "distinct-entities"), key)
    replaced = found.join(new, ["kind", "entity"]).select("row", F.struct(
        "place", written_like(F.col("value"), F.col("kind"), F.col("new")).alias("new"), "kind").alias("entity"))
    replaced = replaced.groupBy(F.col("row").alias("found_row")).agg(
        F.array_sort(F.collect_list("entity")).alias("entities"))

    gaps = F.split(F.col("doc.text"), pattern_for(F.col("doc.text")), -1)
    rebuilt = F.array_join(F.zip_with(gaps, F.col("entities.new"), lambda gap, entity: F.concat(
        gap, F.coalesce(entity, F.lit("")))), "")
    return packed.join(replaced, F.col("row") == F.col("found_row"), "left").select(
        "doc", F.when(F.col("entities").isNull(), F.col("doc.text")).otherwise(rebuilt).alias("text"),
        F.coalesce("entities.kind", F.array().cast("array<string>")).alias("kinds"))
