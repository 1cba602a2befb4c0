"""Replacement of personal data and secrets in texts by made-up values of the same kind.

Everything here is DataFrame expressions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantwise.llm.common import saved

MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н", "господин", "κύριος")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "г-жа", "госпожа", "κυρία")

#: Common given names that are seldom anything else: with a further name behind them, they need no title.
HER = (
    "Alice Amelia Anna Anne Barbara Beatriz Camille Carmen Caroline Catherine Chiara Christine Claudia Clara Elena Elizabeth Emily Emma Eva Fatima Giulia "
    "Hannah Helen Inès Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria María Marie Martha Mary Nicole Olga "
    "Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula Yasmin Анна Елена Мария Наталья Ольга Татьяна Ελένη Μαρία"
).split()
HIM = (
    "Ahmed Alexander Andreas Andrew Antonio Carlos Christopher Daniel David Dmitri Edward Fernando François George Giovanni Hans Henry Ivan Jacques James "
    "Javier Jean Jens John Jonas José Joseph Juan Jürgen Klaus Louis Luca Luis Manuel Matthew Michael Miguel Mohammed Nicolas Oliver Omar Pablo Paul Pedro "
    "Peter Philippe Pierre Rajesh Richard Robert Stefan Steven Thomas William Wolfgang Александр Дмитрий Иван Сергей Γιώργος Νίκος"
).split()

NAME = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)*+"
_START = r"(?<![\p{L}\p{N}_])"
_TITLE = rf"(?:{'|'.join(sorted(MALE + FEMALE, key=len, reverse=True))})\.?\s"
#: A title with one or two names, or a common given name with another one; an initial may stand between them.
PERSON = rf"{_START}(?:{_TITLE}{NAME}(?:(?:\s\p{{Lu}}\.)?\s{NAME})?|(?=\p{{Lu}}\p{{Ll}})(?:{'|'.join(HER + HIM)})(?:-{NAME})?(?:\s\p{{Lu}}\.)?\s{NAME})"

#: What else counts as an entity, by kind.  A text is searched for the first kind that fits at each place.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    # 13 digits are bar codes and times in milliseconds; cards of that length are no longer issued
    "card": r"(?:\d{4}[ -]?){3}\d{4}(?!\d)|\d{14,19}(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|\d{3}[.-]\d{3}[.-]\d{4}(?!\d)|\d{3}-\d{2}-\d{4}(?!\d)",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    # keys with a known beginning, and long runs in which letters and digits alternate as in no word, slug or name
    "secret": (r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|(?:gh[opsur]_|github_pat_|glpat-|AIza|xox[abprs]-)[A-Za-z0-9_-]{16,}+|sk[_-](?:live_|test_|proj-)?[A-Za-z0-9]{16,}+"
               r"|(?=[A-Za-z0-9_-]{24})(?=\d{0,24}(?:[A-Za-z]{1,24}\d{1,24}){3})[A-Za-z0-9_-]++"),
}
VALUE = _START + "(?:" + "|".join(KINDS.values()) + ")"
#: In texts that name a person, every capitalised word is looked at: it may be that name again.
VALUE_OR_NAME = _START + "(?:" + "|".join([*KINDS.values(), NAME]) + ")"

#: Syllables of made-up names, and how given names end by gender.
SCRIPTS = {
    "latin": ("ba ke li mo nu ra se ti vo da fe gi lo mu ne pa ri so ta ve".split(), "na", "ton"),
    "cyrillic": ("ба ке ли мо ну ра се ти во да фе ги ло му не па ри со та ве".split(), "на", "тон"),
    "greek": ("βα κε λι μο νυ ρα σε τι βο δα φε γι λο μυ νε πα ρι σο τα βε".split(), "να", "των"),
}
#: Letters that take the place of others of their script; all further scripts get Latin ones.
LETTERS = {
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρστυφχψω",
    "Arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Devanagari": "कखगघचछजझटठडढणतथदधनपफबभमयरलवशषसह",
    "Latin": "abcdefghijklmnopqrstuvwxyz",
}


def _digest(key: str, kind: Column, value: Column, attempt: Column) -> Column:
    """128 hexadecimal digits that only the key's holder can compute."""
    inner = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, attempt.cast("string"), value), 512)
    return F.sha2(F.concat(F.lit(key), inner), 512)


def _number(digest: Column, i: Column) -> Column:
    """The i-th number from 0 to 255 of a digest, from the start again after 64."""
    return F.conv(F.substring(digest, (i % 64 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")


def _restyled(value: Column, digest: Column) -> Column:
    """Other letters and digits in a value's place: each of the same script, case and kind, all else as it was."""
    def letter(c: Column, n: Column) -> Column:
        pick = lambda pool: F.substring(F.lit(pool), n % len(pool) + 1, F.lit(1))
        found = pick(LETTERS["Latin"])
        for script, pool in LETTERS.items():
            if script != "Latin":
                found = F.when(c.rlike(rf"\p{{Is{script}}}"), pick(pool)).otherwise(found)
        return F.when(c.rlike("[a-z]"), pick(LETTERS["Latin"])).otherwise(found)

    def other(c: Column, i: Column) -> Column:
        n = _number(digest, i)
        return F.when(c.rlike("[0-9]"), (n % 10).cast("string")).when(c.rlike(r"\p{Lu}"), F.upper(letter(c, n))).when(c.rlike(r"\p{L}"), letter(c, n)).otherwise(c)
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _luhn(value: Column) -> Column:
    """A number's check sum as payment cards have it, 0 to 9."""
    digits = F.reverse(F.split(F.regexp_replace(value, r"\D", ""), ""))
    digit = lambda c: F.ascii(c) - 48
    weighed = F.transform(digits, lambda c, i: F.when(i % 2 == 0, digit(c)).otherwise((digit(c) * 2) % 10 + F.floor(digit(c) / 5).cast("int")))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10


def _account_rest(value: Column) -> Column:
    """An international account number's remainder by 97, which is 1 for valid ones."""
    plain = F.replace(value, F.lit(" "))
    turned = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")
    return F.aggregate(turned, F.lit(0), lambda a, c: F.when(c.rlike("[0-9]"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97)


def _made_name(name: Column, digest: Column, ending: int | None, attempt: Column) -> Column:
    """A name in the same script, longer with each attempt, so that names never run out; given names end by gender."""
    def of(script: str) -> Column:
        syllables, *endings = SCRIPTS[script]
        pool = F.array(*map(F.lit, syllables))
        stem = F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda i: F.element_at(pool, _number(digest, i) % len(syllables) + 1)), "")
        return F.initcap(stem if ending is None else F.concat(stem, F.lit(endings[ending])))
    return F.when(name.rlike(r"\p{IsCyrillic}"), of("cyrillic")).when(name.rlike(r"\p{IsGreek}"), of("greek")).otherwise(of("latin"))


def kind_of(entity: Column) -> Column:
    """The kind of a found value; null for numbers whose check sum says that they are no card or account."""
    found = F.lit(None).cast("string")
    for kind, pattern in reversed(KINDS.items()):
        found = F.when(entity.rlike(rf"^(?:{pattern})$"), kind).otherwise(found)
    wrong = ((found == "card") & (_luhn(entity) != 0)) | ((found == "account") & (_account_rest(entity) != 1))
    return F.when(~F.coalesce(wrong, F.lit(False)), found)


def surrogate(entity: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The replacement of an entity at a given attempt; equal entities of a kind always have equal ones."""
    digest = _digest(key, kind, entity, attempt)
    other = _restyled(entity, digest)
    domain = F.substring_index(entity, "@", -1)
    host = _restyled(F.substring_index(domain, ".", 1), _digest(key, F.lit("domain"), domain, F.lit(0)))
    local = F.substring_index(entity, "@", 1)
    email = F.concat(_restyled(F.concat(F.repeat(F.left(local, F.lit(1)), F.lit(6)), local), digest), F.lit("@"), host, F.lit(".example.com"))
    ip = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_number(digest, i) % 254 + 1).cast("string")), ".")
    last = (F.ascii(F.right(other, F.lit(1))) - 48 - _luhn(other) + 10) % 10
    card = F.concat(F.substring(other, F.lit(1), F.length(other) - 1), last.cast("string"))
    country = F.regexp_extract(entity, r"^(\+\d{1,3}(?=\D)|)", 1)
    phone = F.concat(country, F.substring(other, F.length(country) + 1, F.length(other)))
    rest = F.substring(other, F.lit(5), F.length(other))
    check = 98 - _account_rest(F.concat(F.substring(entity, 1, 2), F.lit("00"), rest))
    account = F.concat(F.substring(entity, 1, 2), F.lpad(check.cast("string"), 2, "0"), rest)
    hexadecimal = F.substring(digest, F.lit(1), F.length(entity))
    start = F.regexp_extract(entity, r"^(AKIA|ASIA|gh[opsur]_|github_pat_|glpat-|AIza|xox[abprs]-|sk[_-](?:live_|test_|proj-)?|)", 1)
    secret = F.when(entity.rlike("^[0-9a-f]{24,128}$"), hexadecimal).otherwise(F.concat(start, F.substring(other, F.length(start) + 1, F.length(other))))
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone).when(kind == "account", account)
            .when(kind == "family", _made_name(entity, digest, None, attempt)).when(kind == "given, her", _made_name(entity, digest, 0, attempt))
            .when(kind == "given, him", _made_name(entity, digest, 1, attempt)).otherwise(secret))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, kind, surrogate) for distinct entities: no surrogate twice, and none that is itself an entity of the corpus.

    Without a column ``kind``, an entity's form tells it.  Where two entities
    draw the same value, or one draws a real one, the losers draw again until
    all have their own.
    """
    kind = F.col("kind") if "kind" in entities.columns else F.coalesce(kind_of(F.col("entity")), F.lit("secret"))
    waiting, done = entities.select("entity", kind.alias("kind")), None
    for attempt in range(1000):
        drawn = saved(waiting.withColumn("surrogate", surrogate(F.col("entity"), F.col("kind"), key, F.lit(attempt))), "drawn")
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("entity", "kind")).alias("one")).join(entities.select(F.col("entity").alias("surrogate")), "surrogate", "left_anti")
        if done is not None:
            first = first.join(done.select("surrogate"), "surrogate", "left_anti")
        won = saved(first.select("one.*", "surrogate"), "surrogates")
        done = won if done is None else done.unionByName(won)
        waiting = drawn.join(won, ["entity", "kind"], "left_anti").select("entity", "kind")
        if waiting.isEmpty():
            return done
    raise ValueError("more entities of one kind than values that they can take")


def names_in(persons: DataFrame) -> DataFrame:
    """(number, token, name_kind): the given and family names of each text's persons, each with one role in a text."""
    title = F.regexp_extract("person", rf"^(?:({'|'.join(sorted(FEMALE, key=len, reverse=True))})\.?\s)", 1)
    words = F.regexp_extract_all(F.regexp_replace("person", "^" + _TITLE, ""), F.lit(NAME), F.lit(0))
    parts = persons.select("number", F.explode("persons").alias("person")).select("number", (title != "").alias("titled_her"), words.alias("words"))
    each = parts.select("number", "titled_her", F.size("words").alias("n"), F.posexplode("words").alias("at", "token"))
    first = F.substring_index("token", "-", 1)
    her = first.isin(HER) | (F.col("titled_her") & ~first.isin(HIM))
    role = F.when(F.col("at") == F.col("n") - 1, "family").when(her, "given, her").otherwise("given, him")
    return each.groupBy("number", "token").agg(F.min(role).alias("name_kind"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data and secrets in ``text`` replaced, and their number in ``n_entities``.

    Entities are e-mail and IP addresses, phone numbers, card and account
    numbers with a right check sum, keys and tokens, and persons: names after
    a title or a common given name.  Where a text names a person, each of the
    names is replaced wherever it stands in that text, alone too; such further
    mentions aren't counted.  ``key`` is the secret that surrogates derive
    from.  A value or name has one surrogate in all documents, and different
    ones have different surrogates.  They keep script, letter case,
    separators, country codes, check sums and a person's gender.

    Null texts stay null with 0 entities, texts without an entity stay as they
    are, repeated rows stay repeated; an empty table gives an empty result.
    Further columns may have any name; an earlier ``n_entities`` is replaced.
    """
    names = [c for c in docs.columns if c != "n_entities"]
    body = F.col("doc")[text]
    every = lambda pattern: F.coalesce(F.regexp_extract_all(body, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))
    named = F.size("persons") > 0
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("doc")).select("doc", every(PERSON).alias("persons"))
    found = found.select("doc", "persons", F.when(named, every(VALUE_OR_NAME)).otherwise(every(VALUE)).alias("tokens"))
    some = F.size("tokens") > 0

    # texts with the same findings share one answer, which is a list as long as theirs
    lists = saved(found.where(some).select("persons", "tokens").distinct().withColumn("number", F.monotonically_increasing_id()), "findings")
    each = lists.select("number", F.posexplode("tokens").alias("at", "token")).join(names_in(lists), ["number", "token"], "left")
    each = saved(each.select("number", "at", F.col("token").alias("entity"), F.coalesce("name_kind", kind_of(F.col("token"))).alias("kind")), "entities-in-texts")
    surrogates = assign_surrogates(saved(each.where("kind is not null").select("entity", "kind").distinct(), "entities"), key)
    is_value = F.col("kind").isin(*KINDS).cast("long")
    answers = each.join(surrogates, ["entity", "kind"], "left").groupBy("number").agg(
        F.sort_array(F.collect_list(F.struct("at", F.coalesce("surrogate", "entity").alias("new")))).alias("answer"), F.coalesce(F.sum(is_value), F.lit(0)).alias("n_values"))
    answers = saved(lists.join(answers, "number").select("persons", "tokens", F.col("answer.new").alias("answer"), "n_values"), "answers")

    between = F.when(named, F.split(body, VALUE_OR_NAME, -1)).otherwise(F.split(body, VALUE, -1))
    changed = F.array_join(F.zip_with(between, "answer", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    rows = lambda new, n: [*((new if c == text else F.col("doc")[c]).alias(c) for c in names), n.alias("n_entities")]
    with_some = found.where(some).join(answers, ["persons", "tokens"]).select(*rows(changed, F.col("n_values") + F.size("persons")))
    return with_some.unionByName(found.where(~some).select(*rows(body, F.lit(0).cast("long"))))
