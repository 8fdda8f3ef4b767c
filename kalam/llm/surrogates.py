"""Replace personal data by surrogates of the same kind.

Detected entities (e-mail addresses, phone, card and account numbers, IP
addresses, access tokens, and names after a form of address or with a common
given name) are replaced by made-up ones that look alike: digits stay digits,
letters keep their case and script, names keep their gender, separators stay
where they are, and check digits of cards and accounts stay right. The surrogate
depends on a secret key and on the entity alone. So one person's address reads
the same in every document and spelling, and two never become one: surrogates
that meet each other or a real entity are drawn again. Given names are drawn
within their family name, and both are double names once the single ones are taken.
A name found in a document is also replaced where that has the family name alone,
save that names which are ordinary words stay in longer ones ("White House").

The key is a setting of the session, ``spark.kalam.surrogateKey``. Without it each
session draws its own, so surrogates of different sessions can't be matched.

Everything runs as DataFrame functions. Only distinct entities take part in
drawing surrogates, and only documents with entities are shuffled.

Nulls and odd rows: a null text stays null. Rows that repeat an id are matched
by id and text. Columns other than ``text`` and ``n_chars`` stay as they are.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalam.llm.tables import join_on, read, saved, with_text_key

KEY_SETTING = "spark.kalam.surrogateKey"

# Forms of address by gender.
ADDRESS = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"],
           "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"]}
# Given names to draw from, by gender and script.
NAMES = {("f", "latin"): ["Ada", "Clara", "Elena", "Greta", "Irene", "Julia", "Laura", "Marta", "Nora", "Paula", "Rosa", "Vera"],
         ("m", "latin"): ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Paul", "Victor"],
         ("f", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
         ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел"],
         ("f", "greek"): ["Άννα", "Ειρήνη", "Ελένη", "Μαρία", "Σοφία"],
         ("m", "greek"): ["Γιώργος", "Δημήτρης", "Νίκος", "Πέτρος", "Σπύρος"]}
# More given names that mark a person without a form of address.
COMMON_NAMES = {"f": ["Alice", "Amanda", "Andrea", "Angela", "Anna", "Anne", "Barbara", "Carmen", "Caroline", "Catherine", "Claudia",
                      "Emily", "Emma", "Eva", "Hannah", "Helen", "Isabel", "Jennifer", "Jessica", "Karen", "Katharina", "Linda", "Lisa",
                      "Lucia", "Maria", "Marie", "Mary", "Monika", "Nicole", "Patricia", "Rachel", "Sabine", "Sandra", "Sarah", "Sofia",
                      "Sophie", "Susan", "Teresa", "Ursula"],
                "m": ["Alexander", "Andreas", "Andrew", "Antonio", "Carlos", "Charles", "Christian", "Daniel", "Edward", "Francisco",
                      "Frank", "George", "Hans", "Henry", "James", "Jan", "Jean", "John", "José", "Joseph", "Juan", "Karl", "Kevin",
                      "Klaus", "Luis", "Manuel", "Michael", "Miguel", "Nicolas", "Patrick", "Pedro", "Peter", "Pierre", "Richard",
                      "Robert", "Stefan", "Steven", "Thomas", "William", "Wolfgang"]}
# Beginnings and endings of made-up family names.
FAMILIES = {"latin": (["alder", "berg", "birk", "brand", "cal", "dorn", "eller", "falk", "gart", "hart", "hol", "kest", "lind", "mar", "nor",
                       "ost", "rein", "sand", "tal", "wes"],
                      ["au", "beck", "by", "dale", "en", "feld", "ham", "holm", "ing", "land", "ley", "low", "man", "ner", "sen", "son",
                       "stein", "ton", "well", "wick"]),
            "cyrillic": (["бел", "вол", "гор", "дуб", "жар", "зим", "кор", "лас", "мор", "нев", "рос", "сол", "тар", "чер"],
                         ["енко", "ик", "инский", "ко", "ович", "ук", "чук"]),
            "greek": (["αλεξ", "βασιλ", "δημ", "θεοδωρ", "καλ", "λαμπρ", "μαρκ", "νικολ", "παπ", "στεφαν"],
                      ["ακης", "ατος", "ιδης", "ογλου", "οπουλος", "ου"])}
SCRIPTS = {"latin": r"\p{IsLatin}", "cyrillic": r"\p{IsCyrillic}", "greek": r"\p{IsGreek}"}
# Family names that are ordinary words; beside another capitalised word they name no person.
WORD_NAMES = ["Banks", "Bell", "Best", "Bird", "Bishop", "Black", "Brown", "Bush", "Church", "Cook", "Cross", "Day", "Field", "Ford", "Fox",
              "Gold", "Grand", "Gray", "Green", "Gross", "Hall", "Hill", "House", "King", "Klein", "Lake", "Law", "Little", "Long", "Love",
              "May", "North", "Page", "Park", "Power", "Price", "Rich", "Rose", "Short", "Silver", "South", "Stone", "West", "White",
              "Winter", "Wolf", "Wood", "Woods", "Young"]

EMAIL = r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}"
SECRET = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?:[0-9]*[A-Fa-f])[A-Fa-f0-9]{30,}(?![A-Za-z0-9])"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IP = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
PHONE = r"(?<![0-9A-Za-z+])\+[0-9]{1,3}[ .\-]?(?:\([0-9]{1,4}\)[ .\-]?)?[0-9]{2,4}(?:[ .\-]?[0-9]{2,4}){1,4}(?![0-9])"
NUMBER = (r"(?<![0-9A-Za-z])(?:\([0-9]{3}\) ?[0-9]{3}[ .\-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[.\-][0-9]{3}[.\-][0-9]{4}"
          r"|(?:[0-9]{4}[ \-]){3}[0-9]{4}|[0-9]{9,19})(?![0-9A-Za-z])")
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"
TITLE = "(?:" + "|".join(ADDRESS["f"] + ADDRESS["m"]) + r")\.? "
FEMALE, MALE = [[name for (own, _), names in NAMES.items() if own == gender for name in names] + COMMON_NAMES[gender] for gender in "fm"]
PERSON = r"(?=\p{Lu})(?<![\p{L}\p{N}])(?:" + "|".join(FEMALE + MALE) + r") \p{Lu}\p{Ll}+"
NAME = rf"(?:(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}]){TITLE}\p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?|{PERSON})"
KINDS = {"email": EMAIL, "secret": SECRET, "ip": IP, "phone": PHONE, "account": ACCOUNT, "number": NUMBER, "name": NAME}
ENTITY = "|".join(KINDS.values())

# A character is replaced by one of its own class.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
           "αεηιουω", "βγδζθκλμνξπρστφχψ", "աբգդեզէըթժիլխծկհձղճմյնշոչպջռսվտրցփքօֆ")
HEX_CLASSES = ("0123456789", "abcdef")
ROUNDS_BEFORE_LONGER = 8
DOUBLE_NAMES_AFTER = 2
FORM = f"^{TITLE}"
ALPHANUMERIC = "0123456789abcdefghijklmnopqrstuvwxyz"


def secret_key(spark: SparkSession) -> str:
    """The key that the session names, or one drawn for it and kept there."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def has_entity(text: Column) -> Column:
    """Whether a text holds an entity; a quick look for the marks of one spares most texts the long pattern."""
    marks = text.rlike("[0-9@]") | text.rlike(PERSON)
    for form in ADDRESS["f"] + ADDRESS["m"]:
        marks = marks | text.contains(form)
    return F.coalesce(marks & text.rlike(ENTITY), F.lit(False))


def _characters(text: Column, change) -> Column:
    """``text`` with ``change(character, place from 1)`` in place of every character."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(places, lambda i: change(F.substr(text, i, F.lit(1)), i)), "")


def entities(mentions: DataFrame) -> DataFrame:
    """Kind and identity of each mention: ``mention, kind, head, body, tail``.

    Mentions of equal identity (``head``, ``body`` and ``tail``) mean the same
    entity, however they are written. Only ``body`` is secret: a country code,
    a top-level domain or a form of address may stay.
    """
    text = F.col("mention")
    kind = F.coalesce(*[F.when(text.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in KINDS.items()], F.lit("number"))
    plain = F.regexp_replace(F.lower("mention"), r"[^\p{L}\p{N}]", "")

    def by_kind(otherwise, **values):
        return F.coalesce(*[F.when(F.col("kind") == name, value) for name, value in values.items()], otherwise)
    return (mentions.withColumn("kind", kind)
            .withColumn("head", by_kind(F.lit(""), phone=F.regexp_extract(plain, "^(1|7|[02-689][0-9])", 1), account=F.substring(plain, 1, 2)))
            .withColumn("tail", by_kind(F.lit(""), email=F.regexp_extract(F.lower("mention"), r"(\.[a-z]+)$", 1)))
            .withColumn("body", by_kind(
                F.lower("mention"), name=F.lower(F.regexp_extract("mention", r"(\p{L}+)$", 1)), number=plain,
                phone=F.substr(plain, F.length("head") + 1), account=F.substring(plain, 3, 99),
                email=F.expr("left(lower(mention), length(mention) - length(tail))"))))


def draw(key: str, attempt: int) -> tuple[Column, Column]:
    """The random code, to be added as ``code``, and by it a surrogate for ``body``, by the secret key and the number of the attempt."""
    body = F.concat("body", F.lit("a" * max(0, attempt - ROUNDS_BEFORE_LONGER)))
    code = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt)), "kind", "head", "body", "tail"), 512)

    def other(character, place):
        number = F.conv(F.substr(F.col("code"), F.pmod(place * 2, F.lit(120)) + 1, F.lit(6)), 16, 10).cast("long") + place

        def pick(classes):
            return F.coalesce(*[F.when(F.instr(F.lit(x), character) > 0,
                                       F.substr(F.lit(x), (number % len(x) + 1).cast("int"), F.lit(1))) for x in classes],
                              F.when(character.rlike(r"\p{L}"), F.lit("e")), character)
        return F.when(F.col("kind") == "secret", pick(HEX_CLASSES)).otherwise(pick(CLASSES))
    octets = [F.conv(F.substring("code", 8 * i + 1, 6), 16, 10).cast("long") % 254 + 1 for i in range(4)]

    def given(names):
        picks = [F.element_at(F.array(*[F.lit(name.lower()) for name in names]), (F.conv(F.substring("code", 8 * i + 1, 6), 16, 10).cast("long") % len(names) + 1).cast("int"))
                 for i in range(min(1 + attempt // ROUNDS_BEFORE_LONGER, 16))]
        return F.concat_ws("-", *picks)

    def family(starts, ends):
        parts = [F.concat(*[F.element_at(F.array(*map(F.lit, some)), (F.conv(F.substring("code", 8 * i + at, 4), 16, 10).cast("int") % len(some) + 1).cast("int"))
                            for some, at in ((starts, 1), (ends, 5))]) for i in range(min(1 + attempt // DOUBLE_NAMES_AFTER, 16))]
        return F.concat_ws("-", *parts)
    last = F.coalesce(*[F.when(F.col("body").rlike(f"^{SCRIPTS[script]}+$"), family(*parts)) for script, parts in FAMILIES.items()],
                      _characters(body, other))
    first = F.coalesce(*[F.when(F.col("head") == f"{gender} {script}", given(names)) for (gender, script), names in NAMES.items()])
    return code, (F.when(F.col("kind") == "ip", F.concat_ws(".", *octets)).when(F.col("kind") == "given", first).when(F.col("kind") == "name", last)
                  .otherwise(_characters(body, other)))


def _rest(text: Column) -> Column:
    """The remainder by 97 of an account number, letters read as 10 to 35."""
    return F.aggregate(F.filter(F.split(text, ""), lambda x: x != ""), F.lit(0), lambda rest, x: (
        (rest * F.when(x.rlike("[a-z]"), 100).otherwise(10) + F.instr(F.lit(ALPHANUMERIC), x) - 1) % 97).cast("int"))


def with_check_digits(new: Column) -> Column:
    """``new`` with right check digits where ``body`` has them: the last one of a card, the first two of an account."""
    def moved(body, check):
        return F.concat(F.substring(body, 3, 99), F.col("head"), check)
    start = F.expr("left(new, length(new) - 1)")
    last = F.element_at(F.filter(F.array(*map(F.lit, "0123456789")), lambda x: F.call_function("luhn_check", F.concat(start, x))), 1)
    account = F.concat(F.lpad((98 - _rest(moved(new, F.lit("00")))).cast("string"), 2, "0"), F.substring(new, 3, 99))
    card = (F.col("kind") == "number") & F.col("body").rlike("^[0-9]{13,19}$") & new.rlike("^[0-9]+$") & F.call_function("luhn_check", F.col("body"))
    return (F.when(card, F.concat(start, last))
            .when((F.col("kind") == "account") & (_rest(moved(F.col("body"), F.substring("body", 1, 2))) == 1), account).otherwise(new))


def given_names(found: DataFrame) -> DataFrame:
    """The given names among the mentions as entities: ``mention, kind, head, body, tail``; ``tail`` is the family name."""
    given = F.regexp_extract("mention", rf"^(?:{TITLE})?+(\p{{L}}+) \p{{L}}+$", 1)
    # The form of address tells the gender, or else the given name.
    gender = F.when(F.regexp_extract("mention", r"^(\p{L}+)", 1).isin(ADDRESS["f"] + FEMALE), "f").otherwise("m")
    script = F.when(given.rlike(SCRIPTS["cyrillic"]), "cyrillic").when(given.rlike(SCRIPTS["greek"]), "greek").otherwise("latin")
    return found.filter((F.col("kind") == "name") & (given != "")).select(
        "mention", F.lit("given").alias("kind"), F.concat_ws(" ", gender, script).alias("head"), F.lower(given).alias("body"), F.col("body").alias("tail"))


def distinct_surrogates(found: DataFrame, key: str) -> DataFrame:
    """A surrogate ``new`` for each identity, all distinct and none of them real."""
    identity = ["kind", "head", "body", "tail"]
    real = saved(found.select(*identity).distinct(), "surrogate-entities")
    done, open_rows, attempt = real.withColumn("new", F.lit("")).limit(0), real, 0
    while True:
        code, new = draw(key, attempt)
        drawn = saved(open_rows.withColumn("code", code).withColumn("new", new)
                      .withColumn("new", with_check_digits(F.col("new"))).drop("code"), "surrogate-draws")
        used = real.select("kind", "head", F.col("body").alias("new"), "tail").unionByName(done.select("kind", "head", "new", "tail"))
        first = F.row_number().over(Window.partitionBy("kind", "head", "new", "tail").orderBy("body")) == 1
        free = drawn.join(used, ["kind", "head", "new", "tail"], "left_anti").withColumn("first", first).filter("first").drop("first")
        free = saved(free.select(*identity, "new"), "surrogate-settled")
        done = done.unionByName(free)
        open_rows = drawn.drop("new").join(free, identity, "left_anti")
        attempt += 1
        if open_rows.isEmpty():
            return done


def replacements(mentions: DataFrame, key: str) -> DataFrame:
    """``mention, replacement`` for a table of distinct mentions."""
    found = saved(entities(mentions), "surrogate-mentions")
    identity = ["kind", "head", "body", "tail"]
    given = given_names(found)
    new = distinct_surrogates(found.select("mention", *identity).unionByName(given), key)
    capital = F.array_join(F.transform(F.split("new", "-"), F.initcap), "-")
    first = given.join(new, identity).select("mention", F.concat(capital, F.lit(" ")).alias("first"))
    rows = found.join(new, identity).join(first, "mention", "left")
    whole = F.concat("head", "new", "tail")

    def cased(source, new):
        return F.when(source.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    def in_place(character, place):
        return cased(character, F.substr(F.col("whole"), place, F.lit(1)))

    def in_turn(character, place):
        before = F.length(F.regexp_replace(F.substr(F.col("mention"), F.lit(1), place), r"[^\p{L}\p{N}]", ""))
        return F.when(character.rlike(r"[\p{L}\p{N}]"), cased(character, F.substr(F.col("whole"), before, F.lit(1)))).otherwise(character)
    name = F.concat(F.regexp_extract("mention", FORM, 0), F.coalesce("first", F.lit("")), capital)
    return rows.withColumn("whole", whole).select("mention", F.when(F.col("kind") == "name", name)
        .when(F.col("kind") == "ip", F.col("new"))
        .when(F.length("new") != F.length("body"), F.col("whole"))
        .when(F.col("kind").isin("email", "secret"), _characters(F.col("mention"), in_place))
        .otherwise(_characters(F.col("mention"), in_turn)).alias("replacement"))


def plain_names(mention: Column, replacement: Column) -> Column:
    """A name without its form of address, and its family name alone, each with its surrogate; empty for other entities."""
    old, new = F.regexp_replace(mention, FORM, ""), F.regexp_replace(replacement, FORM, "")

    def pair(a, b):
        return F.struct(F.length(a).alias("size"), a.alias("old"), b.alias("new"))
    family = pair(F.substring_index(old, " ", -1), F.substring_index(new, " ", -1))
    return F.when(mention.rlike(f"^(?:{NAME})$"), F.array(pair(old, new), family)).otherwise(F.array().cast("array<struct<size:int,old:string,new:string>>"))


def _alone(name: Column) -> Column:
    """A pattern for the name as whole words."""
    after = F.when(name.isin(WORD_NAMES), r"(?![\p{L}\p{N}]| \p{Lu}\p{Ll})").otherwise(r"(?![\p{L}\p{N}])")
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])"), name, after)


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """The documents with all detected entities replaced, and ``n_replaced``."""
    row = ["doc_id", "text_key"]
    found = saved(with_text_key(docs.select("doc_id", "text").filter(has_entity(F.col("text"))))
                  .select(*row, F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("mentions"))
                  .dropDuplicates(row), "surrogate-found")
    each = found.select(*row, F.posexplode("mentions").alias("place", "mention"))
    new = saved(replacements(each.select("mention").distinct(), key), "surrogate-replacements")
    lists = (each.join(new, "mention").groupBy(*row)
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "replacement"))), lambda x: x["replacement"]).alias("_new"),
                  F.sort_array(F.array_distinct(F.flatten(F.collect_list(plain_names(F.col("mention"), F.col("replacement"))))), False).alias("_names")))
    has = has_entity(F.col("text"))
    between = F.split("text", ENTITY, -1)

    def without_names(part):
        return F.aggregate("_names", part, lambda text, name: F.regexp_replace(text, _alone(name["old"]), name["new"]))
    text = F.array_join(F.zip_with(between, "_new", lambda a, b: F.concat(without_names(a), F.coalesce(b, F.lit("")))), "")
    # Each plain name has its family name once.
    families = F.array_distinct(F.transform(F.filter("_names", lambda x: ~x["old"].contains(" ")), lambda x: x["old"]))
    plain = F.aggregate(families, F.lit(0), lambda n, name: n + F.regexp_count(F.array_join(between, "\n"), _alone(name)))
    whole = with_text_key(docs.filter(has).select(F.struct("*").alias("row"), "doc_id", "text"))
    changed = join_on(whole, lists, row).select("row", text.alias("new_text"), (F.size("_new") + plain).alias("n_replaced"))
    new = {"text": F.col("new_text"), "n_replaced": F.col("n_replaced")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("new_text").cast(docs.schema["n_chars"].dataType)
    columns = dict.fromkeys([*docs.columns, "n_replaced"])
    return docs.filter(~has).withColumn("n_replaced", F.lit(0)).unionByName(
        changed.select(*[new.get(name, F.col("row")[name]).alias(name) for name in columns]))


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with surrogates in place of personal data."""
    return with_surrogates(read(spark, data_dir, "documents"), secret_key(spark))
