"""Compile a regular expression to a Boolean trigram query that every matching text must satisfy.

This follows Cox, "Regular expression matching with a trigram index" (2012). Trigrams are lowercase ASCII, so a query
may produce false positives but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

# Maximum number of exact strings to enumerate for a subpattern.
_MAX_EXACT_STRINGS = 8
# Syntax that Java, which executes the pattern, interprets differently from Python, which parses it here.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[[^\]]*\[|\\[v0]|\(\?[a-zA-Z]*[ux]")


class Query(NamedTuple):
    """An AND of `terms` if `needs_all` is set, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern. Return `MATCH_ALL` if no trigram is required or the syntax is unsupported."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _as_query(_analyse_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _combine(needs_all: bool, queries: Iterable[Query]) -> Query:
    queries = set(queries)
    if not needs_all and MATCH_ALL in queries:
        return MATCH_ALL
    terms = frozenset().union(
        *(query.terms if query.needs_all == needs_all else {query} for query in queries)
    )
    single_term = next(iter(terms)) if len(terms) == 1 else None
    return single_term if isinstance(single_term, Query) else Query(needs_all, terms)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's analysis result, either a set of exact strings or a query, to a query."""
    if isinstance(known, Query):
        return known
    return _combine(
        False,
        (
            Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in known
        ),
    )


def _analyse_sequence(items: Iterable[tuple]) -> set[str] | Query:
    conjuncts, exact_strings = [], {""}
    for opcode, argument in items:
        result = _analyse_item(str(opcode), argument)
        if isinstance(result, Query):
            conjuncts, exact_strings = [*conjuncts, exact_strings, result], {""}
        elif len(exact_strings) * len(result) > _MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
    return (
        _combine(True, map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if (
        not any(isinstance(branch, Query) for branch in branches)
        and len(set().union(*branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _combine(False, map(_as_query, branches))


def _analyse_item(opcode: str, argument) -> set[str] | Query:
    match opcode, argument:
        case "LITERAL", code_point if code_point < 128:
            return {chr(code_point).lower()}
        case "RANGE", (low, high) if high < 128:
            return {chr(code_point).lower() for code_point in range(low, high + 1)}
        case "IN", members:
            return _analyse_alternation(
                [_analyse_item(str(kind), member) for kind, member in members]
            )
        case "BRANCH", (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (*_, subpattern):
            return _analyse_sequence(subpattern)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, subpattern):
            return _analyse_alternation([{""}, _analyse_sequence(subpattern)])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            _,
            subpattern,
        ):
            return _as_query(_analyse_sequence(list(subpattern) * min(min_repeats, 3)))
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
    return MATCH_ALL
