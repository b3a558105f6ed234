"""Personal numbers, dates and addresses replaced by format-preserving pseudonyms.

Every value found is checked first: card numbers by their check digit, dates by
the calendar, network addresses by their range. A valid value is then permuted
within its own format by a Feistel network whose round function is a keyed
digest. The same value always gets the same pseudonym, whatever its separators
or the case of a secret's letters, so records stay linked across documents;
different values get different ones.
Only the holder of the key can undo it.

All work is done by column expressions on the row itself: no shuffle, and no
Python in the tasks. The parts of a text around the found values are joined with
their pseudonyms, so the rest of the text stays as it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"

# Found from left to right; at one place the first that matches is taken.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])"
PHONE = r"(?<![0-9+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"

# Card numbers are unbroken or in groups. A run of fours may hold other numbers of
# four digits too, so check digits tell where its cards start. Looser groups come
# last. No match goes on into a value of another kind or a card of a fixed layout.
OTHERS = f"{ADDRESS}|{DATE}|{PHONE}"
UNBROKEN = r"[0-9]{14,19}(?![0-9])"
SIXES = r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}(?![0-9])"
FOURS = rf"[0-9]{{4}}(?:[ -](?!{OTHERS}|{SIXES})[0-9]{{4}}){{3,}}(?:[ -](?!{OTHERS})[0-9]{{1,3}}(?![0-9/]))?(?![0-9])"
LOOSE = "|".join(rf"[0-9](?:(?:{mark}(?!{OTHERS}|{UNBROKEN}|{SIXES}|{FOURS}))?[0-9]){{12,18}}(?![0-9])" for mark in " -")
CARD = rf"(?<![0-9])(?:{UNBROKEN}|{SIXES}|{FOURS}|{LOOSE})"

SECRET = r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])"
ANY = "|".join((EMAIL, ADDRESS, DATE, PHONE, CARD, SECRET))

# Days that take part, from 1900-01-01 on: a square number of them, so that two
# equal halves make up a day.
FIRST_DAY = "1900-01-01"
DAY_SIDE = 270


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("|", *[p if isinstance(p, Column) else F.lit(p) for p in parts]), 256)


def _number(digest: Column, start: Column, length: int) -> Column:
    return F.conv(F.substr(digest, start, F.lit(length)), 16, 10).cast("long")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _feistel(left: Column, right: Column, mix: Callable[[Column, Column, Column], Column], join: Callable[[Column, Column], Column]) -> Column:
    """Even rounds change the left half by the right one, odd rounds the other way."""

    def turn(state: Column, number: Column) -> Column:
        even = number % 2 == 0
        changed = mix(F.when(even, state["left"]).otherwise(state["right"]), F.when(even, state["right"]).otherwise(state["left"]), number)
        return F.struct(F.when(even, changed).otherwise(state["left"]).alias("left"), F.when(even, state["right"]).otherwise(changed).alias("right"))

    start = F.struct(left.alias("left"), right.alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda state: join(state["left"], state["right"]))


def permuted_pair(left: Column, right: Column, side: int, key: Column | str, kind: str, join: Callable[[Column, Column], Column]) -> Column:
    """Permutes two numbers below ``side`` as one value, and joins the results."""

    def mix(changing: Column, steady: Column, number: Column) -> Column:
        digest = _digest(key, kind, number.cast("string"), steady.cast("string"))
        return (changing + _number(digest, F.lit(1), 12)) % side

    return _feistel(left.cast("long"), right.cast("long"), mix, join)


def permuted_text(value: Column, alphabets: tuple[str, ...], key: Column | str, kind: str) -> Column:
    """Permutes a text's characters; each stays in its alphabet, and others stay as they are."""
    half = F.floor(F.length(value) / 2).cast("int")

    def shifted(letter: Column, by: Column) -> Column:
        found = letter
        for letters in alphabets:
            at = F.instr(F.lit(letters), letter)
            moved = F.substr(F.lit(letters), ((at - 1 + by) % len(letters) + 1).cast("int"), F.lit(1))
            found = F.when((letter != "") & (at > 0), moved).otherwise(found)
        return found

    def mix(changing: Column, steady: Column, number: Column) -> Column:
        digest = _digest(key, kind, number.cast("string"), steady)
        return _bound(digest, lambda digest: F.array_join(F.transform(F.split(changing, ""), lambda c, i: shifted(c, _number(digest, i % 32 * 2 + 1, 2))), ""))

    return _feistel(F.substr(value, F.lit(1), half), F.substr(value, half + 1), mix, lambda left, right: F.concat(left, right))


def check_digit(digits: Column) -> Column:
    """The digit that completes a card number."""

    def weight(digit: Column, place: Column) -> Column:
        value = F.coalesce(digit.try_cast("int"), F.lit(0)) * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(value > 9, value - 9).otherwise(value)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), weight), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def _laid_out(value: Column, digits: Column) -> Column:
    """Puts new digits in the places of the value's own, between its separators."""

    def place(letter: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(letter.rlike("^[0-9]$"), F.substr(digits, before, F.lit(1))).otherwise(letter)

    return F.array_join(F.transform(F.split(value, ""), place), "")


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1))


def _card(value: Column, key: Column | str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    new = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), (DIGITS,), key, "card")
    return _bound(_bound(new, lambda new: F.concat(new, check_digit(new))), lambda digits: _laid_out(value, digits))


def _cards_in_fours(value: Column, key: Column | str) -> Column:
    """Replaces the cards in a run of four-digit groups; the last group may be shorter.

    A card has four groups, or else takes all the rest with the short last one. Cards
    are found from left to right and don't overlap. Each group gets a letter: ``4`` or
    ``5`` where a card of so many groups starts, ``-`` within it and ``.`` elsewhere.
    The time needed grows with the number of groups only.
    """

    def joined(groups: Column, at: Column, n: int) -> Column:
        return F.concat(*[F.get(groups, at + i) for i in range(n)])

    def size_of_card(groups: Column, at: Column) -> Column:
        four, five = joined(groups, at, 4), joined(groups, at, 5)
        last = (at + 5 == F.size(groups)) & F.length(five).between(17, 19)
        return F.when((F.length(four) == 16) & _is_card(four), 4).when(last & _is_card(five), 5).otherwise(0)

    def step(state: Column, size: Column) -> Column:
        taken = (size > 0) & (state["at"] >= F.length(state["letters"]))
        letters = F.concat(F.rpad(state["letters"], state["at"], "."), F.when(size == 4, "4---").otherwise("5----"))
        return F.struct((state["at"] + 1).alias("at"), F.when(taken, letters).otherwise(state["letters"]).alias("letters"))

    def letters_of(groups: Column) -> Column:
        sizes = F.transform(F.sequence(F.lit(0), F.size(groups) - 1), lambda at: size_of_card(groups, at))
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("letters"))
        return F.aggregate(sizes, start, step, lambda state: F.split(F.rpad(state["letters"], F.size(groups), "."), ""))

    def written(parts: Column, letters: Column) -> Column:
        def part_or_card(part: Column, at: Column) -> Column:
            letter = F.get(letters, at)
            return F.when(letter == ".", part).when(letter == "4", _card(joined(parts, at, 4), key)).when(letter == "5", _card(joined(parts, at, 5), key)).otherwise("")

        return F.array_join(F.transform(parts, part_or_card), "")

    # Each group with the mark after it.
    marks = F.concat(F.regexp_extract_all(value, F.lit("[ -]"), F.lit(0)), F.array(F.lit("")))
    marked = F.zip_with(F.split(value, "[ -]"), marks, lambda group, mark: F.concat(group, mark))
    return _bound(_bound(F.split(value, "[ -]"), letters_of), lambda letters: _bound(marked, lambda parts: written(parts, letters)))


def _cased_like(value: Column, new: Column) -> Column:
    """Puts the letters of ``new`` in upper case where the value has them so."""
    return F.array_join(F.zip_with(F.split(value, ""), F.split(new, ""), lambda old, letter: F.when(old.rlike("[A-Z]"), F.upper(letter)).otherwise(letter)), "")


def pseudonym(value: Column, key: Column | str) -> Column:
    """The pseudonym of one found value; a value that isn't valid stays as it is."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    # Area codes in use start with 2 to 9, so 0 and 1 stay apart from them.
    phone = F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), permuted_text(F.right(digits, F.lit(10)), ("01", "23456789"), key, "phone"))
    octets = F.split(value, r"\.")
    halves = [F.get(octets, F.lit(i)).try_cast("int") * 256 + F.get(octets, F.lit(i + 1)).try_cast("int") for i in (0, 2)]
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")), F.lit(FIRST_DAY).cast("date"))
    name = F.substring_index(value, "@", 1)

    def address(left: Column, right: Column) -> Column:
        return F.concat_ws(".", *[x.cast("string") for half in (left, right) for x in (F.floor(half / 256), half % 256)])

    def date(left: Column, right: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), (left * DAY_SIDE + right).cast("int")).cast("string")

    return (
        F.when(value.contains("@"), F.concat(permuted_text(name, (DIGITS, LOWER, LOWER.upper()), key, "email"), F.substr(value, F.length(name) + 1)))
        .when(value.rlike(f"^{ADDRESS}$"), permuted_pair(*halves, 1 << 16, key, "address", address))
        .when(value.rlike(f"^{DATE}$"), F.when(day < DAY_SIDE**2, permuted_pair(F.floor(day / DAY_SIDE), day % DAY_SIDE, DAY_SIDE, key, "date", date)).otherwise(value))
        .when(value.rlike(f"^{PHONE}$"), _laid_out(value, phone))
        .when(value.rlike("[A-Fa-f]"), _cased_like(value, permuted_text(F.lower(value), (DIGITS, "abcdef"), key, "secret")))
        .when(value.rlike(f"^{FOURS}$"), _cards_in_fours(value, key))
        .when(_is_card(value), _card(value, key))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the values in ``text_column`` replaced; all other columns stay.

    A null text stays null. Repeated rows stay, each changed alike; an empty
    table gives an empty result. The key is joined as a table of one row, since
    query plans and event logs would show a literal.
    """
    text, secret = F.col(text_column), f"key {uuid.uuid4().hex}"
    keyed = docs.join(F.broadcast(docs.sparkSession.createDataFrame([(key,)], f"`{secret}` string")))
    changed = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, F.col(secret)))
    parts = F.zip_with(F.split(text, ANY, -1), changed, lambda part, new: F.concat(part, F.coalesce(new, F.lit(""))))
    return keyed.withColumn(text_column, F.when(text.rlike(ANY), F.array_join(parts, "")).otherwise(text)).drop(secret)
