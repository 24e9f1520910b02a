"""Find secrets in texts, with one automaton compiled from the patterns of all rules."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_CONTINUED = bytes(range(0x80, 0xC0))  # all but the first byte of a character in UTF-8


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``head`` leads up to it, then come ``least`` or more characters of the class ``tail``.

    The longest head counts, and all characters of the class that follow it. A match with a shorter tail is
    no secret, but no other match of the rule begins inside it. Patterns know ASCII characters, classes,
    groups, | ? * + and {n}.
    """

    kind: str
    head: str
    tail: str
    least: int
    any_case: bool = False


# What every scan looks for, then well-known token formats of web services.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""", "[A-Za-z0-9+/_.=-]", 8, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
)
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"[A-Za-z0-9+/=\r\n]", 64),
    Rule("code_host", "gh[opsur]_", "[A-Za-z0-9]", 36),
    Rule("chat_bot", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("map_service", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16),
)


def parse(pattern: str, any_case: bool = False) -> tuple:
    """The pattern as a tree of ("set", bytes), ("all", parts in a row), ("any", choices) and ("loop", part)."""
    todo = re.findall(r"\\.|\[(?:\\.|[^\]])+\]|\{\d+\}|.", pattern, re.DOTALL)

    def choices() -> tuple:
        found = [row()]
        while todo and todo[0] == "|":
            todo.pop(0)
            found.append(row())
        return "any", found

    def row() -> tuple:
        found = []
        while todo and todo[0] not in "|)":
            one = todo.pop(0)
            if one == "(":
                part = choices()
                todo.pop(0)
            else:
                letter = re.compile(one, re.IGNORECASE if any_case else 0)
                part = "set", frozenset(b for b in range(128) if letter.fullmatch(chr(b)))
            while todo and todo[0][0] in "?*+{":
                mark = todo.pop(0)
                part = {"?": ("any", [part, ("all", [])]), "*": ("loop", part), "+": ("all", [part, ("loop", part)])}.get(
                    mark) or ("all", [part] * int(mark[1:-1]))
            found.append(part)
        return "all", found

    return choices()


class Automaton:
    """A minimal deterministic automaton for several patterns, as one array of transitions.

    Bytes that no pattern tells apart share a column. States are offsets of their rows; those from ``quiet``
    on end a match, and ``ends`` names the patterns. With ``anywhere`` a match may begin at any byte, and with
    ``backwards`` texts are read from their end.
    """

    def __init__(self, trees: Sequence[tuple], anywhere: bool = False, backwards: bool = False):
        self._steps: list[list[tuple[frozenset, int]]] = []
        self._free: list[list[int]] = []
        self._backwards = backwards
        first = self._node()
        last = [self._wire(tree, self._node(first)) for tree in trees]

        sets = sorted({letters for row in self._steps for letters, _ in row}, key=sorted)
        kinds: dict[tuple, int] = {}
        self.columns = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
        sample = [self.columns.index(k) for k in range(len(kinds))]

        # Subset construction: each set of nodes that some text leads to is a state.
        begin = self._reach({first})
        states, table = {begin: 0}, []
        for nodes in (order := [begin]):
            table.append([])
            for byte in sample:
                after = {to for n in nodes for letters, to in self._steps[n] if byte in letters}
                after = self._reach(after | {first} if anywhere else after)
                if after not in states:
                    states[after] = len(states)
                    order.append(after)
                table[-1].append(states[after])
        ends = [tuple(k for k, n in enumerate(last) if n in nodes) for nodes in order]

        # Minimisation: states stay together until their endings or the groups that follow them differ.
        steps = np.array(table)
        names = sorted(set(ends))
        group, count = np.array([names.index(e) for e in ends]), 0
        while count < (count := len(np.unique(group))):
            group = np.unique(np.column_stack([group, group[steps]]), axis=0, return_inverse=True)[1].ravel()
        member = {g: i for i, g in enumerate(group.tolist())}
        order = sorted(member, key=lambda g: (ends[member[g]] != (), g))
        width = len(sample)
        place = {g: n * width for n, g in enumerate(order)}
        self.steps = [place[g] for own in order for g in group[steps[member[own]]].tolist()]
        self.start = place[int(group[0])]
        self.quiet = width * sum(ends[member[g]] == () for g in order)
        self.ends = {place[g]: ends[member[g]] for g in order if ends[member[g]]}
        nothing = states.get(frozenset())
        self.stuck = -1 if nothing is None else place[int(group[nothing])]
        del self._steps, self._free

    def _node(self, before: int | None = None) -> int:
        self._steps.append([])
        self._free.append([])
        if before is not None:
            self._free[before].append(len(self._free) - 1)
        return len(self._free) - 1

    def _wire(self, tree: tuple, at: int) -> int:
        """Add nodes that read ``tree`` from node ``at`` on; returns the node reached."""
        kind, what = tree
        if kind == "set":
            end = self._node()
            self._steps[at].append((what, end))
            return end
        if kind == "all":
            for part in reversed(what) if self._backwards else what:
                at = self._wire(part, at)
            return at
        if kind == "loop":
            again = self._node(at)
            self._free[self._wire(what, self._node(again))].append(again)
            return self._node(again)
        ends = [self._wire(part, self._node(at)) for part in what]
        end = self._node()
        for one in ends:
            self._free[one].append(end)
        return end

    def _reach(self, nodes: set[int]) -> frozenset[int]:
        todo, found = list(nodes), set(nodes)
        while todo:
            for n in self._free[todo.pop()]:
                if n not in found:
                    found.add(n)
                    todo.append(n)
        return frozenset(found)

    def longest(self, body: bytes, at: int) -> int | None:
        """Where the longest match that begins at ``at`` ends, if there is one."""
        state, end = self.start, at if self.start >= self.quiet else None
        while at < len(body):
            state = self.steps[state + self.columns[body[at]]]
            if state == self.stuck:
                break
            at += 1
            if state >= self.quiet:
                end = at
        return end


class Scanner:
    """Finds the spans of all rules in a text with one pass over its bytes.

    The pass runs backwards, so that the automaton of all rules tells where matches begin. Only there, and
    beyond the end of the rule's match before, is the span then measured.
    """

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        heads = [parse(r.head, r.any_case) for r in rules]
        tails = [parse(r.tail) for r in rules]
        # Without a head, single characters would count as beginnings nearly everywhere.
        self.all = Automaton([("all", [h, *[t] * (1 if r.head else r.least)]) for r, h, t in zip(rules, heads, tails, strict=True)],
                             anywhere=True, backwards=True)
        self.heads = [Automaton([h]) for h in heads]
        self.tails = [Automaton([("loop", t)]) for t in tails]

    def spans(self, body: bytes) -> list[tuple[int, int, int]]:
        """(first byte, number of the rule, byte after the last), in this order."""
        state, steps, quiet = self.all.start, self.all.steps, self.all.quiet
        begins = []
        for at, letter in enumerate(body.translate(self.all.columns)[::-1]):
            state = steps[state + letter]
            if state >= quiet:
                begins.append((at, state))
        found, free = [], [0] * len(self.rules)
        for back, state in reversed(begins):
            at = len(body) - 1 - back
            for k in self.all.ends[state]:
                if at < free[k]:
                    continue
                secret = self.heads[k].longest(body, at)
                end = self.tails[k].longest(body, secret)
                if end > secret:
                    free[k] = end
                    if end - secret >= self.rules[k].least:
                        found.append((at, k, end))
        return found

    def describe(self, body: bytes | None) -> list[dict]:
        """The spans with the names of their rules, counted in characters."""
        found = self.spans(body or b"")
        chars, at, n = {}, 0, 0
        for place in sorted({p for start, _, end in found for p in (start, end)}):
            n += len(body[at:place].translate(None, _CONTINUED))
            chars[place], at = n, place
        return [{"kind": self.rules[k].kind, "start": chars[start], "end": chars[end]} for start, k, end in found]


def find_secrets(text: Column, rules: Sequence[Rule] = BASE_RULES + SERVICE_RULES) -> Column:
    """Spans of secrets in each whole text: an array of kind, start and end (exclusive), in characters.

    Spans of one rule never overlap: of two that would, the one further left stays. Those of different rules
    may. They are sorted by start, then by the order of ``rules``. Null and empty texts have none.
    """
    scanner = Scanner(rules)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            yield pa.array([scanner.describe(body.as_py()) for body in batch.cast(pa.binary())], type=kind)

    return F.arrow_udf(scan, SPANS)(text)
