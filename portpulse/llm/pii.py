"""Replacing personal data by consistent surrogates.

Detected mentions of one identity (an address however it is capitalised, a
number however it is punctuated) get one surrogate everywhere, drawn from a
keyed hash, so what referred to the same person still does and nobody without
the key can go back. Surrogates keep the mention's type, format, letter case
and, for names, gender and script; card numbers have a valid check digit. A name found once is replaced wherever its
document repeats a part of it, by the same part of the surrogate. A check over the whole table draws again
wherever two identities met in one surrogate or a surrogate is somebody's real
value. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.llm.binding import bound
from portpulse.llm.storage import stored

MALE = r"Mr|Sir|Lord|Herr|Sr|Señor|Monsieur|г-н|Господин"
FEMALE = r"Mrs|Ms|Miss|Lady|Dame|Frau|Sra|Señora|Dra|Mme|Madame|г-жа|Госпожа"
TITLE = rf"(?:{MALE}|{FEMALE}|Mx|Dr|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Profesor|Rev|Reverend|Judge|Senator|President|Captain|Доктор|Профессор)\.? "
#: Given names that tell a person without a title, by gender; none that is also a common word.
KNOWN = {
    "m": """Aaron Adam Adrian Alan Albert Alejandro Alexander Alfred Andreas Andrew Anthony Antoine Antonio Arthur Benjamin
        Bernard Brian Bruno Carl Carlos Charles Christian Christopher Daniel David Dennis Diego Dmitry Donald Douglas Edward Emil
        Enrique Eric Ernst Felix Fernando François Francisco Frank Franz Frederick Friedrich Gary George Georg Gerald Gregory
        Günter Guillaume Hans Harold Heinrich Helmut Henri Henry Hugo Ivan Jacob Jacques Jakob James Jason Javier Jeffrey Jerry
        Joachim Johann Johannes John Jonas Jonathan Jorge José Joseph Joshua Juan Jürgen Justin Karl Keith Kenneth Kevin Klaus
        Larry Lars Laurent Lawrence Louis Luis Lukas Manuel Marco Mark Markus Martin Matthew Matthias Michael Michel Miguel
        Mohammed Muhammad Nicolas Nicholas Noah Olivier Oscar Otto Pablo Patrick Paul Pedro Peter Philippe Pierre Rafael Ralph
        Raymond Richard Robert Roger Roland Ronald Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Thomas
        Tim Timothy Tobias Tom Victor Vincent Vladimir Walter Werner William Wolfgang
        Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Иван Игорь Максим Михаил Николай Олег Павел Пётр Сергей Юрий""".split(),
    "f": """Alice Amanda Amy Ana Angela Anna Anne Ann Barbara Beatriz Betty Brenda Camille Carmen Carol Carolyn Catherine Céline Charlotte
        Christina Christine Claudia Cynthia Deborah Debra Diana Diane Donna Dorothy Elena Elisabeth Elizabeth Emily Emma Erika
        Eva Evelyn Françoise Gabriele Gisela Hannah Heather Heidi Helen Helga Ingrid Isabel Isabelle Janet Jennifer Jessica Joan
        Johanna Joyce Judith Julia Julie Karen Katharina Katherine Kathleen Kimberly Laura Lena Linda Lisa Lucía Margaret
        Maria María Marie Marta Martha Mary Megan Melissa Michelle Monika Nancy Nathalie Nicole Nina Olivia Pamela Patricia
        Petra Pilar Rachel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sarah Sharon Shirley Silvia Sofia Sophie Stephanie
        Susan Susanne Sylvie Teresa Theresa Ursula Valérie Victoria Virginia
        Алла Анна Валентина Вера Галина Дарья Екатерина Елена Ирина Ксения Лидия Людмила Мария Наталья Нина Ольга Светлана Татьяна Юлия""".split(),
}


def _any_of(names: list[str]) -> str:
    """A pattern for the names that looks at a first letter once."""
    return "|".join(f"{first}(?:{'|'.join(sorted(n[1:] for n in names if n[0] == first))})" for first in sorted({n[0] for n in names}))


#: A possessive ending is not part of a name.
NAME = r"\p{Lu}(?:[\p{L}-]|['’](?!s(?!\p{L})))+"
FORENAME = rf"(?:{_any_of(KNOWN['m'] + KNOWN['f'])})"
FULL_NAME = rf"(?:(?:{FORENAME}|\p{{Lu}}\.) )*{NAME}"
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\w-])",
    "name": rf"(?<![\p{{L}}-])(?=\p{{L}})(?:(?:{TITLE})+(?:(?:{FORENAME}|\p{{Lu}}\.) {FULL_NAME}|{NAME}(?:(?: \p{{Lu}}\.)* {NAME})?)|{FORENAME} {FULL_NAME})",
}
#: Given names by gender and script, and the syllables surnames are made of.
GIVEN = {
    ("m", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Marco", "Noah", "Oscar", "Paul", "Simon", "Tom", "Victor"],
    ("f", "latin"): ["Alice", "Bianca", "Clara", "Diana", "Emma", "Flora", "Hanna", "Julia", "Laura", "Maria", "Nina", "Olivia", "Paula", "Sofia", "Tina", "Vera"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег", "Павел", "Роман", "Семён", "Фёдор"],
    ("f", "cyrillic"): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Ирина", "Ксения", "Лидия", "Мария", "Нина", "Ольга", "Полина", "Софья", "Юлия"],
}
SYLLABLES = {
    "latin": ["bar", "bel", "cor", "dan", "del", "fen", "gar", "hol", "kar", "len", "mar", "nor", "pel", "ros", "tam", "vel"],
    "cyrillic": ["бар", "бел", "вол", "гор", "дан", "зар", "кам", "лен", "мар", "нов", "пол", "рос", "сав", "тар", "хол", "чер"],
}


#: Attempts to draw a surrogate as long as its identity; later ones add a character each.
SAME_LENGTH = 4


def _kind(mention: Column) -> Column:
    kind = F.lit("name")
    for name in ("card", "phone", "ip", "email"):
        kind = F.when(mention.rlike(f"^(?:{KINDS[name]})$"), name).otherwise(kind)
    return kind


def _identity(mention: Column, kind: Column) -> Column:
    """What all mentions of one identity have in common."""
    person = F.regexp_replace(mention, rf"^(?:{TITLE})+", "")
    # A surname alone is one identity, whoever bears it.
    gender = (
        F.when(~person.contains(" "), "n").when(person.rlike(rf"^(?:{_any_of(KNOWN['f'])}) "), "f").when(person.rlike(rf"^(?:{_any_of(KNOWN['m'])}) "), "m")
        .when(mention.rlike(rf"^(?:{TITLE})*(?:{FEMALE})\.? "), "f").otherwise("m")
    )
    return (
        F.when(kind.isin("email", "ip"), F.lower(mention))
        .when(kind == "name", F.concat(gender, F.lit(" "), F.lower(person)))
        .otherwise(F.regexp_replace(mention, r"\D", ""))
    )


def _number(digest: Column, part: int = 0) -> Column:
    return F.conv(F.substring(digest, 1 + 15 * part, 15), 16, 10).cast("decimal(20,0)")


def _pick(values: list[str], digest: Column, at: int) -> Column:
    """One of 16 values by a hexadecimal digit of the digest."""
    return F.element_at(F.array(*map(F.lit, values)), F.conv(F.substring(digest, at, 1), 16, 10).cast("int") + 1)


def _surrogate(kind: Column, who: Column, attempt: Column, key: str) -> Column:
    """The surrogate in the identity's own normal form."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, who, attempt.cast("string")), 256)
    # A surname depends on the surname alone, so "Mr. Lee" still is "Mr. Tom Lee".
    family = F.sha2(F.concat_ws("|", F.lit(key), F.lit("surname"), F.element_at(F.split(who, " "), -1)), 256)

    def letters(local: Column) -> Column:
        drawn = F.translate(digest, "0123456789", "ghijklmnop")
        numbers = F.lpad(_number(digest, 1).cast("string"), 20, "7")
        new = F.transform(F.split(local, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(numbers, 20 - i % 16, F.lit(1))).when(c.rlike(r"\p{L}"), F.substr(drawn, i % 64 + 1, F.lit(1))).otherwise(c))
        return F.array_join(new, "")

    # Every further attempt makes the space of surrogates larger, so the search ends
    # even where the identities fill their own format.
    longer = F.greatest(attempt - SAME_LENGTH, F.lit(0))

    def digits(keep: Column) -> Column:
        n = F.length(who) - keep
        more = F.substr(F.lpad(_number(digest, 1).cast("string"), 20, "0"), F.lit(3), longer)
        return F.concat(F.substr(who, F.lit(1), keep), F.substr(F.lpad(_number(digest).cast("string"), 20, "0"), 21 - n, n), more)

    def checked(number: Column) -> Column:
        """The number with the last digit that makes its check sum right."""
        stem = F.substr(number, F.lit(1), F.length(number) - 1)
        whole = F.transform(F.array(*map(F.lit, "0123456789")), lambda digit: F.concat(stem, digit))
        return F.get(F.filter(whole, lambda n: F.call_function("luhn_check", n)), F.lit(0))

    def syllables(script: str) -> Column:
        """As many more syllables of the digest as the attempts have grown by."""
        return F.array_join(F.slice(F.array(*(_pick(SYLLABLES[script], digest, k) for k in range(7, 23))), F.lit(1), F.least(longer, F.lit(16))), "")

    def name(script: str) -> Column:
        given = F.when(who.startswith("f"), _pick(GIVEN["f", script], digest, 1)).otherwise(_pick(GIVEN["m", script], digest, 1))
        surname = F.concat(*(_pick(SYLLABLES[script], family, k) for k in range(1, 6)))
        more = F.when(attempt > 3, F.concat(*(_pick(SYLLABLES[script], digest, k) for k in range(2, 5)))).otherwise("")
        alone = F.size(F.split(who, " ")) == 2
        again = F.when(alone & (attempt > 0), _pick(SYLLABLES[script], digest, 6)).otherwise("")
        return F.concat(F.when(alone, "").otherwise(F.concat(given, more, F.lit(" "))), F.initcap(F.concat(surname, again, syllables(script))))

    octets = F.concat_ws(".", (240 + _number(digest) % 16).cast("int").cast("string"), *((_number(digest, k) % 256).cast("int").cast("string") for k in (1, 2, 3)))
    return (
        F.when(kind == "email", F.concat(letters(F.split(who, "@")[0]), F.lit("@"), F.translate(F.substring(digest, 40, 8), "0123456789", "ghijklmnop"), F.lit(".example")))
        .when(kind == "ip", F.concat(octets, F.when(longer > 0, F.concat(F.lit("."), F.substr(F.lpad(_number(digest, 1).cast("string"), 20, "0"), F.lit(3), longer))).otherwise("")))
        .when(kind == "card", bound(digits(F.lit(1)), checked))
        .when(kind == "phone", digits(F.greatest(F.length(who) - 10, F.lit(0))))
        .when(who.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    )


def _styled(mention: Column, kind: Column, new: Column) -> Column:
    """The surrogate as the mention was written: punctuation, title and capitals."""

    def woven(numbers: Column) -> Column:
        def before(i: Column) -> Column:
            return F.length(F.regexp_replace(F.substr(mention, F.lit(1), i), r"\D", ""))

        same = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(numbers, before(i) + 1, F.lit(1))).otherwise(c)), "")
        return F.concat(same, F.substr(numbers, before(F.length(mention)) + 1, F.length(numbers)))

    title = F.regexp_extract(mention, rf"^(?:{TITLE})*", 0)
    plain = F.when(kind.isin("phone", "card"), woven(new)).when(kind == "name", F.concat(title, new)).otherwise(new)
    return F.when((mention == F.upper(mention)) & (mention != F.lower(mention)), F.upper(plain)).otherwise(plain)


def _parts(kind: Column, who: Column, new: Column) -> Column:
    """The words of a name, each with the part of the surrogate that stands for it."""
    words, drawn = F.slice(F.split(who, " "), 2, 100), F.split(new, " ")
    pairs = F.transform(words, lambda w, i: F.struct(w.alias("word"), F.when(i == F.size(words) - 1, F.element_at(drawn, -1)).otherwise(F.get(drawn, F.lit(0))).alias("new")))
    return F.when(kind == "name", F.filter(pairs, lambda p: ~p.word.endswith("."))).otherwise(F.array().cast("array<struct<word:string,new:string>>"))


def _repeats_replaced(text: Column, parts: Column, pattern: Column) -> Column:
    """``text, n``: the text with the words of its document's names replaced."""

    def woven(found: Column) -> Column:
        def new(word: Column) -> Column:
            drawn = F.get(F.filter(parts, lambda p: p.word == F.lower(word)), F.lit(0)).new
            return F.when(word == F.upper(word), F.upper(drawn)).otherwise(drawn)

        whole = F.transform(F.split(text, pattern), lambda gap, i: F.concat(gap, F.coalesce(new(F.get(found, i)), F.lit(""))))
        return F.struct(F.array_join(whole, "").alias("text"), F.size(found).alias("n"))

    return bound(F.regexp_extract_all(text, pattern, F.lit(0)), woven)


def surrogate_table(identities: DataFrame, key: str) -> DataFrame:
    """``kind, who, surrogate`` for distinct ``kind, who``, no surrogate twice
    within a kind and none equal to an identity of the table.

    Surrogates grow longer than what they stand for only where so many identities
    of a format are taken that few draws are free."""
    settled = None
    open_ = identities.withColumn("attempt", F.lit(0))
    while True:
        drawn = open_.withColumn("surrogate", _surrogate(F.col("kind"), F.col("who"), F.col("attempt"), key))
        real = identities.select("kind", F.when(F.col("kind") == "name", F.substr("who", F.lit(3))).otherwise(F.col("who")).alias("real")).distinct()
        drawn = drawn.join(real, (drawn.kind == real.kind) & (F.lower("surrogate") == F.col("real")), "left").select(drawn["*"], F.col("real").isNotNull().alias("taken"))
        firsts = drawn.where("not taken").groupBy("kind", "surrogate").agg(F.min("who").alias("first"))
        drawn = drawn.join(firsts, ["kind", "surrogate"], "left").withColumn("free", ~F.col("taken") & (F.col("who") == F.col("first")))
        if settled is not None:
            used = settled.select("kind", "surrogate").withColumn("used", F.lit(True))
            drawn = drawn.join(used, ["kind", "surrogate"], "left").withColumn("free", F.col("free") & F.col("used").isNull())
        drawn = stored(drawn.select("kind", "who", "attempt", "surrogate", F.coalesce("free", F.lit(False)).alias("free")), "surrogates")
        good = drawn.where("free").select("kind", "who", "surrogate")
        settled = good if settled is None else settled.unionByName(good)
        open_ = drawn.where("not free").select("kind", "who", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            return settled


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with each mention in ``text`` replaced, and ``n_replaced``.

    Finds e-mail and IPv4 addresses, telephone and card numbers, names after a
    title, full names that begin with a known given name, and words of those
    names elsewhere in the same document. Null texts stay null and count 0;
    other columns are kept, an older ``n_replaced`` is replaced.
    """
    docs = docs.drop("n_replaced")
    pattern = "|".join(KINDS.values())
    hint = rf"[0-9@]|{KINDS['name']}"
    found = docs.where(F.col("text").rlike(hint)).select(F.col("doc_id").alias("__doc"), F.posexplode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("at", "mention"))
    found = found.withColumn("kind", _kind(F.col("mention")))
    mentions = stored(found.withColumn("who", _identity(F.col("mention"), F.col("kind"))), "mentions")
    table = surrogate_table(mentions.select("kind", "who").distinct(), key)
    styled = _styled(F.col("mention"), F.col("kind"), F.col("surrogate"))
    new = mentions.join(table, ["kind", "who"]).select("__doc", "at", styled.alias("new"), _parts(F.col("kind"), F.col("who"), F.col("surrogate")).alias("parts"))
    per_doc = new.groupBy("__doc").agg(F.array_sort(F.collect_list(F.struct("at", "new", "parts"))).alias("all"))
    per_doc = per_doc.select("__doc", F.transform("all", lambda m: m["new"]).alias("__new"), F.array_distinct(F.flatten(F.transform("all", lambda m: m["parts"]))).alias("__parts"))
    # Letters, hyphens and apostrophes only, so the words are patterns as they are.
    words = F.array_join(F.array_distinct(F.transform("__parts", lambda p: p.word)), "|")
    repeats = F.concat(F.lit(r"(?<![\p{L}-])(?=\p{Lu})(?iu:"), words, F.lit(r")(?![\p{L}-])"))

    def rebuilt(between: Column) -> Column:
        def plain(part: Column) -> Column:
            return F.struct(part.alias("text"), F.lit(0).alias("n"))

        def joined(parts: Column) -> Column:
            text = F.array_join(F.transform(parts, lambda part, i: F.concat(part.text, F.coalesce(F.get("__new", i), F.lit("")))), "")
            return F.struct(text.alias("text"), (F.size("__new") + F.aggregate(parts, F.lit(0), lambda n, part: n + part.n)).alias("n"))

        return bound(F.transform(between, lambda part: F.when(F.size("__parts") > 0, _repeats_replaced(part, F.col("__parts"), repeats)).otherwise(plain(part))), joined)

    whole = F.when(F.size("__new") > 0, bound(F.split("text", pattern), rebuilt)).otherwise(F.struct(F.col("text").alias("text"), F.lit(0).alias("n")))
    both = docs.join(per_doc, F.col("doc_id") == F.col("__doc"), "left").withColumn("__whole", F.explode(F.array(whole)))
    kept = [F.col("__whole.text").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    return both.select(*kept, F.col("__whole.n").alias("n_replaced"))
