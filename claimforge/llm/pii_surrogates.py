"""Replace personal data by surrogates that look alike, one surrogate per person, number or address.

A surrogate follows from a secret key and the entity's normalised value, so the
same entity reads the same everywhere, and "Ms Anna Berg" and "Ms Berg" still
share a surname afterwards.  All distinct entities of the corpus are checked
against each other: no two share a surrogate, and no surrogate is another
entity's real value.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.frames import free_name, lookup, stored, without

# Given names by script and gender; a name is replaced by another one of its own list.
GIVEN_NAMES = {
    ("latin", "f"): """
        Abigail Ada Adriana Agnes Agnieszka Aisha Alexandra Alexandria Alice Alicia Alina Alison Allison Amanda Amber
        Amelia Amy Ana Andrea Angela Angelica Angelina Anita Anja Anke Ann Anna Anne Annette Annie Antonia Ashley Astrid
        Audrey Barbara Beatrice Beatriz Becky Bernadette Beth Bethany Betty Beverly Bianca Birgit Bonnie Brenda Bridget
        Brigitte Brittany Camila Camille Candice Carla Carmen Carol Caroline Carolyn Cassandra Catalina Caterina
        Catherine Cecilia Celine Chantal Charlotte Cheryl Chiara Chloe Christa Christiane Christina Christine Cindy
        Claire Clara Claudia Colleen Connie Constance Cristina Cynthia Daniela Danielle Deborah Debra Denise Diana Diane
        Dolores Donna Dora Doris Dorothy Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Elise Elizabeth Ella Ellen
        Elsa Emilia Emily Emma Erica Erika Erin Esther Ethel Eugenia Eva Eveline Evelyn Fatima Felicia Fiona Florence
        Frances Francesca Franziska Frida Gabriela Gabriele Gabrielle Gail Geraldine Gertrude Gina Giulia Gladys Gloria
        Grace Greta Guadalupe Gudrun Gwendolyn Hanna Hannah Heather Heidi Heike Helen Helena Helga Hilary Hilda Ida Ines
        Inge Ingrid Irene Irina Iris Irma Isabel Isabella Isabelle Jacqueline Jane Janet Janice Jasmine Jeanne Jenna
        Jennifer Jenny Jessica Jill Joan Joanna Joanne Johanna Josephine Joyce Juana Juanita Judith Judy Julia Julie
        Juliette Justine Karen Karin Karina Karla Katarina Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katja
        Katrin Kayla Kelly Kerstin Kimberly Kirsten Kristen Kristina Laura Lauren Lea Lena Leonor Leslie Lillian Linda
        Lisa Lois Lola Loretta Lorraine Louise Lucia Lucy Luisa Lydia Lynn Madeleine Magdalena Manuela Marcia Margaret
        Margarita Margot Marguerite Maria Marianne Marie Marilyn Marina Marion Marjorie Marlene Marta Martha Martina
        Mary Maureen Megan Melanie Melissa Mercedes Michelle Mildred Miriam Molly Monica Monika Monique Nadia Nadine
        Nancy Naomi Natalia Natalie Natasha Nathalie Nicole Nina Nora Norma Olga Olivia Pamela Paola Patricia Paula
        Pauline Peggy Petra Phyllis Pilar Priya Rachael Rachel Ramona Raquel Rebecca Regina Renate Renee Rita Roberta
        Rosa Rosemary Roxanne Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Selma Shannon Sharon Sheila Shirley
        Silke Silvia Simone Sofia Sonia Sonja Sophia Sophie Stacy Stefanie Stella Stephanie Susan Susanna Susanne
        Suzanne Svetlana Sylvia Sylvie Tamara Tanja Tanya Tara Tatiana Teresa Theresa Therese Tiffany Tina Tracy Ulrike
        Ursula Valentina Valerie Vanessa Vera Veronica Victoria Vivian Wanda Wendy Xenia Yasmin Yolanda Yvonne Zoe
    """,
    ("latin", "m"): """
        Aaron Abdul Abraham Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfonso
        Alfred Alfredo Ali Allan Allen Alvin Amir Anders Andre Andreas Andres Andrew Andrzej Angelo Anthony Antoine
        Anton Antonio Armando Arnold Arthur Arturo Axel Barry Bart Bastian Ben Benedikt Benjamin Bernard Bernd Bernhard
        Bill Bjorn Bob Bobby Boris Brad Bradley Brandon Brendan Brett Brian Bruce Bruno Bryan Byron Caleb Calvin Cameron
        Carl Carlo Carlos Cesar Chad Charles Chris Christian Christoph Christophe Christopher Claude Clemens Clifford
        Clyde Cody Colin Conrad Corey Craig Curtis Damien Damon Dan Daniel Danny Darren Darryl Dave David Dennis Derek
        Detlef Didier Diego Dieter Dietmar Dirk Dmitri Dominic Dominik Donald Douglas Duncan Dustin Dylan Eddie Edgar
        Eduardo Edward Edwin Elias Elijah Emil Emilio Emmanuel Enrique Eric Erik Ernest Ernst Ethan Eugene Evan Fabian
        Fabio Federico Felipe Felix Ferdinand Fernando Filip Florian Francesco Francis Francisco Franck Frank Franz Fred
        Frederic Frederick Friedrich Fritz Gabriel Gareth Gary Gavin Geoffrey Georg George Georges Gerald Gerard Gerardo
        Gerhard Gilbert Giorgio Giovanni Giuseppe Glenn Gordon Graham Greg Gregory Guido Guillaume Guillermo Gunther
        Gustav Guy Hans Harald Harold Harry Hassan Hector Heiko Heinrich Heinz Helmut Henri Henrik Henry Herbert Herman
        Hermann Horst Howard Hubert Hugo Ian Ibrahim Ignacio Igor Ivan Jack Jacob Jacques Jaime Jake Jakob James Jan
        Jared Jason Javier Jean Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jim Jimmy Joachim Joaquin Joe Joel Johan
        Johann Johannes John Johnny Jonas Jonathan Jorge Jose Joseph Joshua Juan Juergen Jules Julian Julien Julio
        Justin Kai Karl Karsten Keith Ken Kenneth Kevin Klaus Konrad Kurt Kyle Larry Lars Laurent Lawrence Leo Leon
        Leonard Leonardo Leroy Lloyd Logan Lorenzo Louis Luca Lucas Ludwig Luis Luke Malcolm Manfred Manuel Marc Marcel
        Marco Marcus Mario Mark Markus Martin Marvin Mathias Mathieu Matteo Matthew Matthias Maurice Mauricio Max
        Maximilian Mehmet Melvin Micah Michael Michel Miguel Mike Mikhail Milan Mitchell Mohamed Mohammed Moritz
        Muhammad Mustafa Nathan Nathaniel Neil Nicholas Nico Nicolas Niels Nigel Nikolai Noah Norbert Norman Olaf Oliver
        Omar Oscar Oskar Otto Owen Pablo Pascal Patrick Paul Pavel Pedro Perry Pete Peter Phil Philip Philipp Philippe
        Pierre Rafael Ralf Ralph Ramon Randy Raphael Raul Raymond Reinhard Rene Ricardo Richard Rick Robert Roberto
        Rodney Rodrigo Roger Roland Rolf Roman Ronald Ronnie Ross Roy Rudolf Rupert Russell Ryan Salvador Sam Samuel
        Santiago Scott Sean Sebastian Sergei Sergio Seth Shane Shaun Shawn Simon Stanley Stefan Stephan Stephen Steve
        Steven Stuart Sven Terrence Terry Theo Theodore Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tommy Tony
        Travis Trevor Tyler Udo Ulrich Uwe Vernon Victor Vincent Vladimir Volker Walter Warren Wayne Werner Wesley
        Wilhelm William Willie Wolfgang Xavier Yannick Yusuf Yves Zachary
    """,
    ("cyrillic", "f"): """
        Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина
        Елена Елизавета Жанна Зинаида Инна Ирина Ксения Лариса Лидия Людмила Маргарита Марина Мария Наталья Нина Оксана
        Ольга Полина Раиса Светлана Софья Тамара Татьяна Юлия
    """,
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий
        Владимир Владислав Вячеслав Геннадий Георгий Григорий Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл
        Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей Станислав Степан Фёдор Юрий Ярослав
    """,
}

# Forms of address and the gender they tell.
TITLES = {
    "Mr": "m", "Mister": "m", "Herr": "m", "Herrn": "m", "Monsieur": "m", "Señor": "m", "Sr": "m", "Господин": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "Sra": "f", "Госпожа": "f",
}

# Forms of address that tell no gender; they also follow others, as in "Frau Dr.".
NEUTRAL_TITLES = ("Dr", "Prof", "Professor", "Professorin", "Doctor", "Doktor", "Docteur", "Dra", "Mx", "Доктор", "Профессор")

VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу", "greek": "αεηιου"}
CONSONANTS = {"latin": "bcdfghjklmnprstvwz", "cyrillic": "бвгджзклмнпрстфхцчш", "greek": "βγδζθκλμνπρστφχψ"}

# Words that follow a given name where it names a place, an institution or a thing.
NO_SURNAMES = """
    Act Airport Avenue Award Bank Bay Beach Boulevard Bridge Cathedral Center Centre Church City Clinic College County
    Court Creek Day Drive Festival Foundation Gardens Hall Harbour Hill Hospital Hotel House Institute Island Lake Lane
    Law Library Method Museum Palace Park Period Plaza Prize River Road School Square Station Street Theatre Theorem
    Tower University Valley Way
"""

# What a phone number keeps: the whole country code after a plus sign, or the zero before an area code.
KEPT_OF_PHONE = re.compile(r"(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{0,3})|0)?")

# Tries at the entity's own length before a colliding surrogate grows by one character.
TRIES_PER_LENGTH = 4

_GENDER = {name: (script, gender) for (script, gender), names in GIVEN_NAMES.items() for name in names.split()}
_NAME = r"[^\W\d_]*[^\W\d_a-zà-öø-ÿа-я][^\W\d_]+(?:[-'’][^\W\d_]+)*"

_TITLE = "|".join((*TITLES, *NEUTRAL_TITLES))
_BARE = r"[^\s\"'&;,<>()\[\]{}]"  # a character of a secret without quotes

PATTERNS = {
    "email": r"[\w.%+-]+@[^\W_](?:[\w-]*[^\W_])?(?:\.[^\W_](?:[\w-]*[^\W_])?)+",
    # Without quotes, a value needs a digit or has to follow "=" at once and be no name of a variable.
    "secret": r"(?i:token|secret|password|passwd|api[_-]?key)(?i:[_-]?key)?[\"']?\s*[=:]\s*(?:"
              r"[\"'](?P<secret_value>(?=[^\"'\s]{8}|[^\"'\s\d]*\d)[^\"'\s]{6,})[\"']"
              rf"|(?P<bare_value>(?:(?={_BARE}*\d)(?={_BARE}{{6}})|(?<==)(?!\w*(?i:token|secret|passw|key))(?=[^\W_]{{8}}))"
              rf"{_BARE}*(?![.!?:]){_BARE}(?=[.!?:]*(?:[\s\"'&;,<>)\]}}]|\Z))))",
    "iban": r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # With a country or area code, national with a leading zero (but no date), or three groups of ten digits.
    # Fewer than eight digits after a plus sign are no phone number.
    "phone": r"(?<![\w+])(?!\+(?:[ .()-]{0,2}\d){1,7}(?![ .()-]{0,2}\d))(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{3}\)[ .-]?|\d{3}[.-](?=\d{3}[.-]))\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
             r"|(?<![\w+.,/-])(?!\d\d(?P<day>[./-])\d\d?(?P=day)(?:\d{4}|\d\d)(?![./-]?\d))\(?0[1-9](?:[ ./()-]{0,2}\d){7,10}(?![ ./-]?\d)"
             r"|(?<![\w+.,/-])(?<!\d )[2-9]\d\d \d{3} \d{4}(?![ .,-]?\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "person": rf"\b(?=[^\W\d_a-z])(?:(?P<title>{_TITLE})\.?\s+(?:(?:{_TITLE})\.?\s+)*(?P<names>{_NAME}(?:[ ]{_NAME}){{0,2}})|(?P<given>{'|'.join(_GENDER)})[ ](?!(?:{'|'.join(NO_SURNAMES.split())})\b)(?P<surname>{_NAME}))\b",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))


_PERSON_WORDS = {*TITLES, *NEUTRAL_TITLES, *_GENDER}
_SECRET_WORDS = ("token", "secret", "passw", "api")
_CAPITALISED = re.compile(r"\b[A-ZÀ-ÞА-Я]\w+")
_DIGIT = re.compile(r"\d")


def may_have_entities(text: str) -> bool:
    """False only if no pattern can match; most texts are settled by this cheap look."""
    return bool(
        "@" in text
        or _DIGIT.search(text)
        or (("=" in text or ":" in text) and any(w in text.casefold() for w in _SECRET_WORDS))
        or not _PERSON_WORDS.isdisjoint(_CAPITALISED.findall(text))
    )


class Entity(NamedTuple):
    """A detected entity: its place in the text, its kind, and the value that identifies it."""

    start: int
    end: int
    kind: str
    value: str


def find_entities(text: str) -> Iterator[Entity]:
    """Entities in order.  Given names and surnames of persons are entities of their own."""
    for match in ENTITY.finditer(text) if may_have_entities(text) else ():
        kind = next(k for k in PATTERNS if match.group(k) is not None)
        if kind == "person":
            gender = TITLES.get(match.group("title") or "")
            words = list(re.finditer(r"[^ ]+", match.group("names") or f"{match.group('given')} {match.group('surname')}"))
            offset = match.start("names") if match.group("names") else match.start("given")
            for i, word in enumerate(words):
                name = word.group()
                last = i == len(words) - 1
                script, own_gender = _GENDER.get(name, (None, None))
                part = "surname" if last or not script else f"given-{script}-{gender or own_gender}"
                value = name if part != "surname" else unicodedata.normalize("NFC", name).casefold()
                yield Entity(offset + word.start(), offset + word.end(), part, value)
        elif kind == "secret":
            part = "secret_value" if match.group("secret_value") else "bare_value"
            yield Entity(*match.span(part), kind, match.group(part))
        else:
            value = match.group()
            value = value.casefold() if kind == "email" else value if kind == "ip" else re.sub(r"[^0-9A-Z+]", "", value)
            yield Entity(*match.span(), kind, value)


def _draws(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless numbers that follow from the key and the entity."""
    block = 0
    while True:
        message = f"{kind}\n{value}\n{attempt}\n{block}".encode("utf-8", "surrogatepass")
        digest = hmac.new(key, message, hashlib.sha256).digest()
        yield from (int.from_bytes(digest[i : i + 4], "big") for i in range(0, 32, 4))
        block += 1


def _letter(char: str, draws: Iterator[int]) -> str:
    """A letter of the same script and sort; letters of scripts without a table stay in their block of characters."""
    base = unicodedata.normalize("NFD", char.lower())[0]
    name = unicodedata.name(base, "").split(" ")[0].lower()
    if name in VOWELS:
        table = VOWELS[name] if base in VOWELS[name] else CONSONANTS[name]
        return table[next(draws) % len(table)]
    block = ord(char) & ~63
    letters = [chr(c) for c in range(block, block + 64) if unicodedata.category(chr(c)) == unicodedata.category(char)]
    return letters[next(draws) % len(letters)]


def _with_check_digit(digits: str) -> str:
    """The number with its last digit set so that the Luhn sum fits."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits[:-1])))
    return digits[:-1] + str(-total % 10)


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """Normalised surrogate of a normalised value; later attempts give others."""
    draws = _draws(key, kind, value, attempt)
    grow = attempt // TRIES_PER_LENGTH
    if kind.startswith("given-"):
        # A keyed order of the list, in which every name is replaced by the next: no two names get the same one.
        _, script, gender = kind.split("-")
        names = sorted(GIVEN_NAMES[script, gender].split(), key=lambda n: hmac.new(key, n.encode(), hashlib.sha256).digest())
        return names[(names.index(value) + 1) % len(names)] if value in names else names[next(draws) % len(names)]
    if kind == "ip":
        address = ".".join(str(1 + next(draws) % 223 if i == 0 else next(draws) % 256) for i in range(4))
        return f"{address}:{1 + next(draws) % 65535}" if grow else address
    if kind == "secret" and re.fullmatch(r"[0-9a-fA-F]+", value):
        return "".join("0123456789abcdef"[next(draws) % 16] for _ in range(len(value) + grow))
    keep = {"email": len(value) - value.rfind("."), "iban": 0}.get(kind, 0)
    fixed = 2 if kind == "iban" else KEPT_OF_PHONE.match(value).end() if kind == "phone" else 0
    body = value[fixed : len(value) - keep]
    changed = "".join(
        str(next(draws) % 10) if c.isdecimal() else _letter(c, draws) if c.isalpha() else c for c in body
    )
    if kind in ("surname", "email", "secret"):
        changed = "".join(_letter("b" if value.isascii() else body[0], draws) for _ in range(grow)) + changed
    else:
        changed += "".join(str(next(draws) % 10) for _ in range(grow))
    result = value[:fixed] + changed + value[len(value) - keep :]
    if kind == "iban":
        result = result.upper()
        number = int("".join(str(int(c, 36)) for c in result[4:] + result[:2] + "00"))
        return f"{result[:2]}{98 - number % 97:02d}{result[4:]}"
    if kind == "card" and value == _with_check_digit(value):
        return _with_check_digit(result)
    return result


def fit_format(kind: str, original: str, replacement: str) -> str:
    """Write a surrogate the way the original was written: its separators and its capitals."""
    if kind in ("phone", "card", "iban", "ssn"):
        characters = iter(replacement)
        return "".join(next(characters, "") if c.isalnum() or c == "+" else c for c in original) + "".join(characters)
    if original.isupper() and len(original) > 1:
        return replacement.upper()
    if kind == "surname":
        return "-".join(p[:1].upper() + p[1:] for p in replacement.split("-"))
    if kind == "email" and len(original) == len(replacement):
        return "".join(r.upper() if o.isupper() else r for o, r in zip(original, replacement))
    return replacement


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Distinct surrogates for distinct entities: columns ``kind``, ``value`` and ``surrogate``.

    Every round compares the new surrogates with each other, with those already
    settled and with all real values.  An entity whose surrogate is taken tries again;
    of several new ones the smallest value keeps it.  Surrogates grow by a character
    every few tries, so free ones never run out, however many real values there are.
    Given names come from short lists and are left out, because many people share
    one anyway.
    """
    secret = key.encode()

    @F.arrow_udf("string")
    def replaced(kind: pa.Array, value: pa.Array, attempt: pa.Array) -> pa.Array:
        rows = zip(kind.to_pylist(), value.to_pylist(), attempt.to_pylist())
        return pa.array([surrogate(k, v, a, secret) for k, v, a in rows], pa.string())

    def tried(df: DataFrame, attempt: int) -> DataFrame:
        return stored(df.select("kind", "value", replaced("kind", "value", F.lit(attempt)).alias("surrogate")), "surrogates")

    known = stored(entities.select("kind", "value").distinct(), "entities")
    given = F.col("kind").startswith("given-")
    settled = tried(known.filter(given), 0)
    real = known.filter(~given).select("kind", F.col("value").alias("surrogate"))
    taken = real
    waiting, attempt = known.filter(~given), 0
    while waiting.limit(1).count():
        new = tried(waiting, attempt)
        first = new.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        free = stored(first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "value", "surrogate"), "settled-surrogates")
        settled, taken = settled.union(free), taken.union(free.select("kind", "surrogate"))
        waiting, attempt = stored(new.join(free, ["kind", "value"], "left_anti").select("kind", "value"), "waiting-entities"), attempt + 1
    return settled


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every detected entity replaced, and ``n_replaced``, their number.

    Replaced are names after a form of address or with a known given name, e-mail
    addresses, phone, card, account and social security numbers, IP addresses and
    secrets.  Gender and script of names, letter case, separators, number of digits, country
    codes and check digits are preserved.

    A null text stays null with 0 replacements.  Equal texts get equal results.
    An input column named ``n_replaced`` is replaced.
    """
    digest, found = free_name(docs, "digest"), free_name(docs, "found")

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (i, *pair)
                for i, body in enumerate(batch.column("text"))
                for pair in dict.fromkeys((e.kind, e.value) for e in find_entities(body.as_py() or ""))
            ]
            row, kind, value = (list(c) for c in zip(*rows)) if rows else ([], [], [])
            yield pa.RecordBatch.from_pydict({
                digest: batch.column(digest).take(pa.array(row, pa.int64())),
                "kind": pa.array(kind, pa.string()), "value": pa.array(value, pa.string()),
            })

    marked = without(docs, "n_replaced").withColumn(digest, F.md5(F.encode(F.col(f"`{text}`"), "UTF-8")))
    mentions = stored(
        marked.select(digest, F.col(f"`{text}`").alias("text")).mapInArrow(detect, f"{digest} string, kind string, value string").distinct(),
        "mentions",
    )
    table = assign_surrogates(mentions, key)
    by_text = (
        lookup(mentions, table, ["kind", "value"])
        .groupBy(digest).agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias(found))
    )

    @F.arrow_udf("struct<text: string, n: int>")
    def rewritten(text: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for body, known in zip(text, found):
            body = body.as_py()
            table = {(e["kind"], e["value"]): e["surrogate"] for e in known.as_py() or ()}
            parts, at, count = [], 0, 0
            for e in find_entities(body) if table else ():
                parts += [body[at : e.start], fit_format(e.kind, body[e.start : e.end], table[e.kind, e.value])]
                at, count = e.end, count + 1
            out.append({"text": None if body is None else "".join(parts) + body[at:], "n": count})
        return pa.array(out, pa.struct([("text", pa.string()), ("n", pa.int32())]))

    changed = free_name(docs, "changed")
    return (
        lookup(marked, stored(by_text, "surrogates-by-text"), [digest])
        .withColumn(changed, rewritten(F.col(f"`{text}`"), F.col(found)))
        .withColumns({text: F.col(changed)["text"], "n_replaced": F.col(changed)["n"]})
        .drop(digest, found, changed)
    )
