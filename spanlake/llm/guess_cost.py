"""Password strength estimation by minimum-cost segmentation into common attack patterns (Wheeler, 2016).

Costs are log10 of the number of guesses, so they are additive across consecutive segments.
"""

import re
from collections.abc import Iterable, Iterator
from math import inf, log10
from typing import NamedTuple

# Common passwords, followed by placeholders used for secrets in examples; most likely first.
COMMON_PASSWORDS = tuple(
    "password admin welcome letmein iloveyou monkey dragon login master hello secret sunshine princess football "
    "baseball shadow summer winter spring autumn test root user guest pass changeme change default example sample "
    "dummy placeholder redacted required optional hidden none null empty true false unknown undefined string value "
    "your my here me insert enter token key api access todo".split()
)
# US keyboard rows, unshifted and shifted. A key is adjacent to two keys in the row above: same column and next column.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
_ADJACENT_KEY_OFFSETS = frozenset([(0, 1), (0, -1), (-1, 0), (-1, 1), (1, 0), (1, -1)])
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_LEET_SUBSTITUTIONS = str.maketrans("4@3!10$57", "aaeiiosst")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DAY_MONTH_PATTERN = rf"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})[-./]?"
_DATE_PATTERNS = (
    (re.compile(_YEAR), log10(200)),
    (re.compile(rf"{_DAY_MONTH_PATTERN}\d\d"), log10(365 * 100)),
    (
        re.compile(rf"{_DAY_MONTH_PATTERN}{_YEAR}|{_YEAR}[-./]?{_MONTH}[-./]?{_DAY}"),
        log10(365 * 200),
    ),
)

MAX_WORD_LENGTH = 24
_MAX_REPEAT_UNIT_LENGTH = 16
_MAX_SEQUENCE_LENGTH = 26
_CHARACTER_COST = 1.0
# An attacker must also guess which kind of pattern comes next.
_PATTERN_COST = 0.5


class Segment(NamedTuple):
    """A span of a password, the `pattern` it matches, and its guess cost."""

    pattern: str
    start: int
    end: int
    cost: float


def build_word_costs(ranked_words: Iterable[str] = ()) -> dict[str, float]:
    """Map the common passwords and `ranked_words` (lowercase letters only, most likely first) to guess costs."""
    words = dict.fromkeys([*COMMON_PASSWORDS, *ranked_words])
    return {word: log10(rank) for rank, word in enumerate(words, start=1)}


def cheapest_segments(
    password: str, words: dict[str, float], known: dict | None = None
) -> list[Segment]:
    """Find the minimum-cost segmentation by dynamic programming, in time linear in the password length."""
    costs = [0.0, *[inf] * len(password)]
    backpointers = [None] * (len(password) + 1)
    repeats = _match_repeats(password, words, known)
    for start in range(len(password)):
        brute_force = Segment("brute force", start, start + 1, _CHARACTER_COST)
        matches = (
            *_match_dictionary_words(password, start, words),
            *_match_dates(password, start),
            *_match_sequences(password, start),
        )
        for segment in (brute_force, *matches, *repeats.get(start, ())):
            if costs[start] + segment.cost < costs[segment.end]:
                costs[segment.end], backpointers[segment.end] = (
                    costs[start] + segment.cost,
                    segment,
                )

    segments, end = [], len(password)
    while end:
        segment = backpointers[end]
        end = backpointers[end].start
        if segments and segment.pattern == segments[-1].pattern == "brute force":
            segment = segments[-1]._replace(
                start=end, cost=segments.pop().cost + segment.cost
            )
        segments.append(segment)
    return segments[::-1]


def estimate_guess_cost(
    password: str, words: dict[str, float], known: dict | None = None
) -> float:
    """Return log10 of the number of guesses an attacker needs, or 0 for an empty password.

    `known` caches costs for this `words` dictionary, so no password or repeat unit is segmented twice.
    """
    known = {} if known is None else known
    if password not in known:
        known[password] = sum(
            segment.cost for segment in cheapest_segments(password, words, known)
        )
    return known[password]


def _match_dictionary_words(
    password: str, start: int, words: dict[str, float]
) -> Iterator[Segment]:
    """Yield dictionary matches at `start`, allowing for capitalisation and leetspeak substitutions."""
    for end in range(start + 2, min(start + MAX_WORD_LENGTH, len(password)) + 1):
        substring = password[start:end]
        lowered = substring.lower()
        if not (word := lowered.translate(_LEET_SUBSTITUTIONS)).isalpha():
            return
        if word in words:
            num_uppercase = sum(map(str.isupper, substring))
            variation_bits = (
                min(num_uppercase, 1)
                if substring.istitle() or substring.isupper()
                else 2 * num_uppercase
            )
            variation_bits += 2 * sum(map(str.__ne__, word, lowered))
            yield Segment(
                "word",
                start,
                end,
                _PATTERN_COST + words[word] + variation_bits * log10(2),
            )


def _match_dates(password: str, start: int) -> Iterator[Segment]:
    for pattern, cost in _DATE_PATTERNS:
        if date_match := pattern.match(password, start):
            yield Segment("date", start, date_match.end(), _PATTERN_COST + cost)


def _match_sequences(password: str, start: int) -> Iterator[Segment]:
    """Yield keyboard walks and alphabetic sequences. Each turn adds the cost of guessing its position and direction."""
    for pattern, get_step in (
        ("keyboard walk", _key_step),
        ("sequence", _alphabet_step),
    ):
        turns, direction = 0, None
        for end in range(
            start + 2, min(start + _MAX_SEQUENCE_LENGTH, len(password)) + 1
        ):
            if not (step := get_step(password[end - 2], password[end - 1])):
                break
            turns = turns + (step != direction)
            direction = step
            if end - start >= 3:
                yield Segment(
                    pattern,
                    start,
                    end,
                    _PATTERN_COST
                    + log10(len(_KEY_POSITIONS) / 2 * (end - start) * 5**turns),
                )


def _key_step(key: str, following: str) -> tuple[int, int] | None:
    (row, column), (next_row, next_column) = _KEY_POSITIONS.get(
        key, (-9, 0)
    ), _KEY_POSITIONS.get(following, (9, 0))
    return (
        step
        if (step := (next_row - row, next_column - column)) in _ADJACENT_KEY_OFFSETS
        else None
    )


def _alphabet_step(letter: str, following: str) -> int | None:
    return step if abs(step := ord(following) - ord(letter)) == 1 else None


def _match_repeats(
    password: str, words: dict[str, float], known: dict | None = None
) -> dict[int, list[Segment]]:
    """Find runs of a repeated unit, keyed by start index. A run's cost covers both the unit and the repeat count."""
    repeats_by_start = {}
    for unit_length in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(password) // 2) + 1):
        for run in re.finditer(rf"(.{{{unit_length}}})\1++", password, re.DOTALL):
            cost = (
                _PATTERN_COST
                + estimate_guess_cost(run[1], words, known)
                + log10(len(run[0]) // unit_length)
            )
            repeats_by_start.setdefault(run.start(), []).append(
                Segment("repeat", *run.span(), cost)
            )
    return repeats_by_start
