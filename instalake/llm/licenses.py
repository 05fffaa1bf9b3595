"""Finding license texts and notices by templates.

Each template is compiled into an automaton over words: mandatory wording must match exactly, optional regions may be
skipped, and replaceable regions take other words. Word hashes point out the few places where some template could
begin, and the automaton runs only from there. Documents are not shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from instalake.llm.arrays import hash_sequences, sizes_to_offsets
from instalake.llm.license_templates import TEMPLATES, Template
from instalake.llm.tasks import WorkerSingleton
from instalake.llm.texts import LETTERS_AND_DIGITS, Texts, make_text_udf

REPLACEABLE_WORDS = 20

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_REPLACEABLE = re.compile(r'var;.*\bmatch="(.*?)"', re.DOTALL)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WILDCARDS = ".+", ".*"
_ANY_WORD = b""
_START_STATE = 0
_PREFIX_HASH_SLOTS = 2**16
_MATCH_TYPE = "struct<label string, form string, first_word long, end_word long, start long, end long>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    replaceable_words: int = REPLACEABLE_WORDS,
) -> DataFrame:
    """One row per document: `doc_id`, `n_words`, its `matches` in order, and `coverage`, the share of words in any.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. A match has its
    template's label and form, and its place in word numbers and in code points, ends exclusive. Matches may overlap,
    but one that lies within another of the same template is left out.

    A replaceable region's `match` is wordings separated by `|`, or `.+` or `.*` for words of any kind. Between
    mandatory wording it takes any number of them, until the rest of the template is first found. Before or after all
    such wording, as in a leading copyright line, nothing delimits it, so it takes up to `replaceable_words`. Broken
    markup raises ValueError before any job starts.

    A null text has no words, no matches and a coverage of 0. Repeated rows get the same result, and other columns
    are ignored.
    """
    plain = [tuple(template) for template in templates]
    TemplateAutomaton(plain, replaceable_words)
    automaton = WorkerSingleton(
        documents.sparkSession, TemplateAutomaton, plain, replaceable_words
    )
    schema = f"n_words long, matches array<{_MATCH_TYPE}>, coverage double"
    scan = make_text_udf(lambda texts: automaton.get().scan(texts), schema)
    return documents.select("doc_id", scan("text").alias("found")).select(
        "doc_id", "found.*"
    )


class TemplateAutomaton:
    """All templates as one nondeterministic automaton, with a state for each word that one of them can take."""

    def __init__(
        self, templates: Sequence[tuple[str, str, str]], replaceable_words: int
    ):
        self._templates = templates
        self._replaceable_words = replaceable_words
        self._moves: list[dict[bytes, list[int]]] = [{}]
        # The states that last over any word, and those in which a match may end, each with its template's number.
        self._loops: dict[int, int] = {}
        self._accepts = {
            state: number
            for number in range(len(templates))
            for state in self._add(number)
        }

        # Tables of hashes: the words that may begin a match whatever follows, and the pairs that may begin one.
        self._opens_alone, self._opens_in_pair = np.zeros((2, _PREFIX_HASH_SLOTS), bool)
        for first, states in self._moves[_START_STATE].items():
            seconds = [second for state in states for second in self._moves[state]]
            if _ANY_WORD in seconds or self._accepts.keys() & states:
                self._opens_alone[_hashes_to_slots(_hash_words([first]))] = True
            else:
                pairs = hash_sequences(
                    [_hash_words([first] * len(seconds)), _hash_words(seconds)]
                )
                self._opens_in_pair[_hashes_to_slots(pairs)] = True

    def scan(self, texts: Texts) -> tuple[np.ndarray, list[list[tuple]], np.ndarray]:
        """Each text's number of words, matches and coverage."""
        words = texts.hashes(texts.words(LETTERS_AND_DIGITS))
        may_open = self._opens_alone[_hashes_to_slots(words.values)]
        may_open[:-1] |= self._opens_in_pair[
            _hashes_to_slots(hash_sequences([words.values[:-1], words.values[1:]]))
        ]
        matches = [[]] * len(words.sizes)
        coverage = np.zeros(len(words.sizes))
        for row in np.flatnonzero(words.sums(may_open)):
            openings = np.flatnonzero(
                may_open[words.offsets[row] : words.offsets[row + 1]]
            )
            matches[row], coverage[row] = self._matches(
                texts.only(row), openings.tolist()
            )
        return words.sizes, matches, coverage

    def _matches(self, text: Texts, openings: list[int]) -> tuple[list[tuple], float]:
        (starts, ends, _), lowered = text.words(LETTERS_AND_DIGITS), text.data.lower()
        found, reached = [], defaultdict(int)
        runs = self._longest_runs(
            lambda place: lowered[starts[place] : ends[place]], len(starts), openings
        )
        for (first, template), end in sorted(runs.items()):
            if end > reached[template]:
                reached[template] = end
                found.append((template, first, end))
        if not found:
            return [], 0.0
        characters = text.characters_before()
        covered = np.zeros(len(starts), bool)
        matches = []
        for template, first, end in found:
            label, form, _ = self._templates[template]
            matches.append(
                (
                    label,
                    form,
                    first,
                    end,
                    characters[starts[first]],
                    characters[ends[end - 1]],
                )
            )
            covered[first:end] = True
        return matches, covered.mean()

    def _longest_runs(
        self, word_at: Callable[[int], bytes], n_words: int, openings: list[int]
    ) -> dict[tuple, int]:
        """By first word and template, where the longest match ends. All runs share one pass over the words."""
        ends, may_open, place = {}, set(openings), 0
        for opening in openings:
            runs, place = {}, max(place, opening)
            while place < n_words and (runs or place in may_open):
                if place in may_open:
                    runs[_START_STATE] = place
                runs = self._advance(runs, word_at(place))
                place = place + 1
                for state in runs.keys() & self._accepts.keys():
                    first = runs[state]
                    template = self._accepts[state]
                    ends[first, template] = place
                    # The regions of a complete match close, or it would reach to the end of the license's next copy.
                    for loop in runs.keys() & self._loops.keys():
                        if self._loops[loop] == template and runs[loop] <= first:
                            del runs[loop]
        return ends

    def _advance(self, runs: dict[int, int], word: bytes) -> dict[int, int]:
        """The states after `word`, each with the first word of the earliest run in it.

        A run that enters a loop replaces the one that waits there, so a broken-off copy is no part of the next one.
        """
        moved = {}
        for state, first in runs.items():
            for key in (word, _ANY_WORD):
                for target in self._moves[state].get(key, ()):
                    moved[target] = min(first, moved.get(target, first))
        return {
            state: first for state, first in runs.items() if state in self._loops
        } | moved

    def _add(self, template: int) -> set[int]:
        """Add a template's states and return those in which it may end."""
        *_, markup = self._templates[template]
        tails, skipping, pieces = {_START_STATE}, [], _MARKUP.split(markup)
        for place, piece in enumerate(pieces):
            if place % 2 == 0:
                tails = self._add_wording(tails, piece)
            elif piece.startswith("beginOptional"):
                skipping.append(tails)
            elif piece == "endOptional" and skipping:
                tails = tails | skipping.pop()
            elif replaceable := _REPLACEABLE.match(piece):
                leading = any(_START_STATE in states for states in (tails, *skipping))
                if (
                    replaceable[1] in _WILDCARDS
                    and not leading
                    and _has_required_text(pieces[place + 1 :])
                ):
                    tails = self._add_loop(tails, replaceable[1], template)
                else:
                    tails = self._add_replaceable(tails, replaceable[1])
            else:
                raise ValueError(f"unexpected <<{piece}>> in a license template")
        if skipping or _START_STATE in tails:
            raise ValueError(
                "a license template must close its optional regions and have mandatory wording"
            )
        return tails

    def _add_loop(self, tails: set[int], match: str, template: int) -> set[int]:
        loop = self._add_word(tails, _ANY_WORD)
        self._loops |= dict.fromkeys(loop, template)
        return tails | loop if match == ".*" else loop

    def _add_replaceable(self, tails: set[int], match: str) -> set[int]:
        if match not in _WILDCARDS:
            if re.search(r"[\\()\[\]{}?*+]", match):
                raise ValueError(
                    f"a replaceable region takes wordings separated by |, or .+ or .*, not {match!r}"
                )
            return set().union(
                *(self._add_wording(tails, wording) for wording in match.split("|"))
            )
        # No match begins with arbitrary words: whatever stands before it may count as them.
        ends, tails = tails if match == ".*" else tails & {_START_STATE}, tails - {
            _START_STATE
        }
        for _ in range(self._replaceable_words):
            tails = self._add_word(tails, _ANY_WORD)
            ends = ends | tails
        return ends

    def _add_wording(self, tails: set[int], wording: str) -> set[int]:
        for word in _WORD.findall(wording.encode().lower()):
            tails = self._add_word(tails, word)
        return tails

    def _add_word(self, tails: set[int], word: bytes) -> set[int]:
        state = len(self._moves)
        self._moves.append({})
        for tail in tails:
            self._moves[tail].setdefault(word, []).append(state)
        return {state}


def _has_required_text(pieces: list[str]) -> bool:
    """Whether the rest of a template, as text and markup in turns, has wording that cannot be skipped."""
    depth = 0
    for place, piece in enumerate(pieces):
        if place % 2 == 0:
            wordings = [piece]
        elif replaceable := _REPLACEABLE.match(piece):
            wordings = replaceable[1].split("|")
        else:
            depth = (
                depth + 1 if piece.startswith("beginOptional") else max(depth - 1, 0)
            )
            continue
        if not depth and all(
            _WORD.search(wording.encode().lower()) for wording in wordings
        ):
            return True
    return False


def _hash_words(words: list[bytes]) -> np.ndarray:
    texts = Texts(b"".join(words), sizes_to_offsets([len(word) for word in words]))
    return texts.hashes(texts.words(LETTERS_AND_DIGITS)).values


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_PREFIX_HASH_SLOTS - 1)
