"""Replace personal data by invented data of the same kind.

Equal entities get equal replacements in all documents, different ones get
different replacements, and nothing leads back to the original without the key.
A replacement has the kind and form of what it stands for: digits stay digits in
the same grouping, and a person keeps gender and script.

People are found by common given names and by titles; after that their surname is
also replaced where it stands alone in the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import bind, saved
from strata.operators.joins import bounded_broadcast

#: Given names by script and gender, for finding people and for naming their stand-ins.
GIVEN = {
    ("latin", "f"): "Alice Amelia Amy Ana Andrea Anna Anne Barbara Beatriz Camille Carla Carmen Caroline Catherine Charlotte Chloe Christine Clara "
                    "Claire Elena Elisabeth Elizabeth Emily Emma Eva Hannah Heike Helen Ines Isabel Jane Jennifer Jessica Julia Julie Karen Katrin "
                    "Laura Lea Linda Lisa Lucia Lucy Manon Margaret Maria Marie Marta Mary Monika Nicole Olivia Patricia Paula Rachel Rebecca "
                    "Sabine Sarah Silvia Sofia Sophie Susan Teresa Ursula Zoe".split(),
    ("latin", "m"): "Alexander Andreas Andrew Antonio Benjamin Brian Carlos Charles Christian Daniel David Diego Edward Eric Felix Fernando "
                    "Francisco George Hans Henry Hugo Jacques James Javier Jean John Jonas Jorge Joseph Juan Julien Karl Kevin Klaus Louis Lucas "
                    "Luis Lukas Manuel Martin Matthew Michael Miguel Nicolas Oliver Pablo Paul Pedro Peter Philip Pierre Richard Robert Samuel "
                    "Sebastian Stefan Stephen Thomas Tobias Uwe William Wolfgang".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
    ("cyrillic", "m"): "Иван Пётр Алексей Дмитрий Сергей Андрей Михаил Николай".split(),
}
#: Syllables of invented surnames by script.
SYLLABLES = {
    "latin": ["bar", "den", "fol", "gar", "hol", "kin", "lan", "mer", "nor", "pel", "ros", "tam", "ven", "wil"],
    "cyrillic": ["бор", "вен", "гор", "дан", "кол", "лап", "мир", "нов", "пет", "рож", "сол", "тар"],
}
#: Country codes of telephone numbers.
_COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What comes before the part of a telephone number that tells it from others: country code and trunk zero.
_DIALLED_FIRST = rf"^(?:{_COUNTRY})?[ ().-]*0?"
_SURNAME = r"(?:Mc|Mac|O['’]|D['’])?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?(?!\p{L})"
_NAME_START = r"(?=\p{Lu})(?<![\p{L}-])"
#: A word after one of these is a surname; after the first ones, two words are a given name and a surname.
#: After the German titles the second word may be any noun.
_TITLE = r"(?<=(?<!\p{L})(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sra?)\.?[ ])"
_GERMAN_TITLE = r"(?<=(?<!\p{L})(?:Herr|Herrn|Frau)[ ])"
#: What is found, in order of precedence.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ -]?)?\(?\d{3}\)?[ -]\d{3}[ -]\d{4}(?!\d)"  # 017-555-7713
             r"|(?<![\d+])\+\d(?:[ ().-]{0,2}\d){7,14}(?!\d)"  # +44 20 7946 0958
             r"|(?<![\d+])(?<!\d[ .-])(?:0\d(?:[ .-]\d\d){4}|[67]\d\d(?:[ ]\d\d){3}"  # 06 12 34 56 78, 612 34 56 78
             r"|0\d{2,4}(?:[ /-]\d{6,8}|[ ]\d{3,4}[ ]\d{3,4}))(?![ .-]?\d)",  # 030 1234567, 020 7946 0958
    "number": r"(?<![0-9A-Za-z])(?:\d{13,19}|\d{3}-\d{2}-\d{4}|\d{4}(?:[ -]\d{4}){3})(?![0-9A-Za-z])",
    "person": _NAME_START + r"(?:(?:" + "|".join(n for names in GIVEN.values() for n in names) + r")(?:-\p{Lu}\p{Ll}+)?|" + _TITLE
              + r"\p{Lu}\p{Ll}+)[ ](?:\p{Lu}\.[ ])?(?:(?:von|van|de|der|den|del|la|di|da)[ ]){0,2}" + _SURNAME,
    "surname": _NAME_START + f"(?:{_TITLE}|{_GERMAN_TITLE}){_SURNAME}",
}
#: Most characters start nothing, which is seen soonest by looking at the character first.
_PEOPLE = rf"(?=\p{{Lu}})(?:{PATTERNS['person']}|{PATTERNS['surname']})"
ANY = rf"{PATTERNS['email']}|(?=[\d+(])(?:{PATTERNS['ip']}|{PATTERNS['phone']}|{PATTERNS['number']})|{_PEOPLE}"


def _pattern(text: Column) -> Column:
    """:data:`ANY`, and the surnames of the people found in the text wherever they stand alone."""
    people = F.regexp_extract_all(text, F.lit(_PEOPLE), F.lit(0))
    return bind(F.array_distinct(F.transform(people, _last_word)), lambda surnames: F.when(F.size(surnames) > 0, F.concat(
        F.lit(f"{ANY}|{_NAME_START}(?:"), F.array_join(surnames, "|"), F.lit(r")(?![\p{L}-])"))).otherwise(F.lit(ANY)))


def _last_word(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def _kind(mention: Column) -> Column:
    kind = F.when(F.contains(mention, F.lit("@")), "email")
    for name in ("ip", "phone", "number"):
        kind = kind.when(mention.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.when(F.contains(mention, F.lit(" ")), "person").otherwise("surname")


def _canonical(kind: Column, mention: Column) -> Column:
    """One form for all ways to write an entity."""
    return (F.when(kind == "email", F.lower(mention)).when(kind == "number", F.regexp_replace(mention, r"\D", ""))
            .when(kind == "phone", F.regexp_replace(F.regexp_replace(mention, _DIALLED_FIRST, ""), r"\D", ""))
            .when(kind == "person", F.concat_ws(" ", F.substring_index(mention, " ", 1), _last_word(mention))).otherwise(mention))


def _pick(choices: list[str], digest: Column, at: Column | int) -> Column:
    return F.get(F.split(F.lit(" ".join(choices)), " "), F.pmod(F.xxhash64(digest, at if isinstance(at, Column) else F.lit(at)), F.lit(len(choices))).cast("int"))


def _invent(kind: Column, entity: Column, family: Column, digest: Column, attempt: Column) -> Column:
    """A stand-in drawn with ``digest``; names and mail addresses grow with ``attempt``, so that there is always a free one.

    ``family`` is the stand-in of a person's surname.  A given name that is not listed
    counts as a woman's if it ends like most of them.
    """
    first_digit = F.when(kind == "phone", _pick(list("123456789"), digest, 0)).otherwise(_pick(list("0123456789"), digest, 0))
    letters = F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.when(i == 0, first_digit).otherwise(
        _pick(list("0123456789"), digest, i))).when(c.rlike("[a-z]"), _pick(list("abcdefghijklmnopqrstuvwxyz"), digest, i)).otherwise(c))
    octets = F.concat_ws(".", *[F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(256)) for i in range(4)])
    cyrillic = entity.rlike(r"\p{IsCyrillic}")

    def surname(script: str) -> Column:
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: _pick(SYLLABLES[script], digest, i)), ""))

    def given(script: str, gender: str) -> Column:
        """One name, or after many collisions several with hyphens."""
        return F.array_join(F.transform(F.sequence(F.lit(0), F.floor(attempt / 4).cast("int")), lambda i: _pick(GIVEN[script, gender], digest, i)), "-")

    first = F.regexp_extract(entity, r"^[^ -]*", 0)
    name = F.when(cyrillic, F.when(first.rlike("[ая]$"), given("cyrillic", "f")).otherwise(given("cyrillic", "m"))).when(
        first.isin(GIVEN["latin", "f"]) | (~first.isin(GIVEN["latin", "m"]) & first.rlike("[ae]$")), given("latin", "f")).otherwise(given("latin", "m"))
    longer = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: _pick(list("abcdefghijklmnopqrstuvwxyz"), digest, -1 - i)), "")
    return (F.when(kind == "ip", octets).when(kind == "person", F.concat_ws(" ", name, family))
            .when(kind == "surname", F.when(cyrillic, surname("cyrillic")).otherwise(surname("latin")))
            .when((kind == "email") & (attempt > 2), F.concat(longer, F.array_join(letters, "")))
            .otherwise(F.array_join(letters, "")))


def stand_ins(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``entity``, ``stand_in`` for distinct ``kind``, ``entity``: different for each, and none of the entities themselves.

    People with one surname get one surname, so that it still stands for them alone.
    """
    people = F.col("kind") == "person"
    surnames = entities.where(people | (F.col("kind") == "surname")).select(F.lit("surname").alias("kind"), _last_word(F.col("entity")).alias("entity"))
    families = _drawn(surnames.distinct().withColumn("family", F.lit(None).cast("string")), key)
    others = entities.where("kind != 'surname'").withColumn("surname", F.when(people, _last_word(F.col("entity"))))
    named = others.join(bounded_broadcast(families.select(F.col("entity").alias("surname"), F.col("stand_in").alias("family"))), "surname", "left")
    return families.union(_drawn(named.select("kind", "entity", "family"), key))


def _drawn(entities: DataFrame, key: str) -> DataFrame:
    """The stand-ins of ``kind``, ``entity``, ``family``.

    Draws that collide are repeated for all but one of those concerned.
    """
    named, attempt, settled = ["kind", "entity"], 0, None
    entities = saved(entities)
    open_ones = entities
    while True:
        digest = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "entity", F.lit(attempt)), 256)
        drawn = open_ones.withColumn("digest", digest).withColumn(
            "stand_in", _invent(F.col("kind"), F.col("entity"), F.col("family"), F.col("digest"), F.lit(attempt))).drop("digest")
        taken = entities.select("kind", F.col("entity").alias("stand_in"))
        if settled is not None:
            taken = taken.union(settled.select("kind", "stand_in"))
        free = drawn.join(taken, ["kind", "stand_in"], "left_anti")
        won = free.groupBy("kind", "stand_in").agg(F.min("entity").alias("entity")).select(*named, "stand_in")
        settled = saved(won if settled is None else settled.union(won))
        open_ones = saved(entities.join(settled, named, "left_anti"))
        attempt += 1
        if open_ones.isEmpty():
            return settled


def _in_form(kind: Column, mention: Column, stand_in: Column) -> Column:
    """The digits of a stand-in in the grouping of the mention, after its own country code."""
    kept = F.when(kind == "phone", F.regexp_extract(mention, _DIALLED_FIRST, 0)).otherwise("")
    grouped = bind(F.substr(mention, F.length(kept) + 1), lambda rest: F.array_join(F.transform(F.split(rest, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(stand_in, F.length(F.regexp_replace(F.substr(rest, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c)), ""))
    return F.when(kind.isin("phone", "number"), F.concat(kept, grouped)).otherwise(stand_in)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with all found entities replaced, and ``replaced``, their number.

    ``key`` is the secret that decides the replacements: keep it to get the same
    ones again, throw it away to make them final.  NULL texts stay NULL.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    of = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("of_id"), F.xxhash64("text").alias("of_text")]
    mentions = saved(documents.select(*of, F.posexplode(F.regexp_extract_all("text", _pattern(F.col("text")), F.lit(0))).alias("at", "mention"))
                     .withColumn("kind", _kind(F.col("mention"))).withColumn("entity", _canonical(F.col("kind"), F.col("mention"))))
    known = stand_ins(mentions.select("kind", "entity").distinct(), key)
    new = (mentions.join(known, ["kind", "entity"]).select("of_id", "of_text", F.struct(
        "at", _in_form(F.col("kind"), F.col("mention"), F.col("stand_in")).alias("new")).alias("new"))
        .groupBy("of_id", "of_text").agg(F.sort_array(F.collect_set("new")).alias("new")))
    found = documents.select("*", *of).join(bounded_broadcast(saved(new)), ["of_id", "of_text"], "left")
    # Between the pieces that the pattern cuts a text into stand, in order, the replacements.
    whole = F.array_join(F.flatten(F.zip_with(F.split("text", _pattern(F.col("text")), -1), F.col("new.new"), lambda piece, new: F.array(
        piece, F.coalesce(new, F.lit(""))))), "")
    return found.select("doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(whole).alias("text"),
                        F.coalesce(F.size("new"), F.lit(0)).alias("replaced"))
