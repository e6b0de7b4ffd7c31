"""Extract constant assignments from source code and configuration files."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

# Prefilter: text that does not match this pattern contains no assignments.
ASSIGNMENT_HINT_PATTERN = r"[:=>]|#define|ENV|\w\(|\(\s*[\"']"

# Matches an assignment target: an entry with 'name' and 'value' fields, a variable or key, a
# macro or Dockerfile ENV variable, an opening XML tag, a setter, or the first argument of a call.
_TARGET = re.compile(
    r"""\b (?i: (?:name|key) ["']?[ \t]*+[:=][ \t]*+["']? (?P<entry>[A-Za-z_][\w.-]*+) ["']?
                ,?\s*+ ["']?value["']? [ \t]*+[:=][ \t]*+ )
      | (?<![\w.-]) -{0,2} (?P<name>[A-Za-z_][\w.-]*+) ["'\]]*+ [ \t]*+
        (?: (?: :[ \t]*+[&\w\[\]]++[ \t]++ )? =(?![=>]) | := | => | :(?![:/]) ) [ \t]*+
      | (?:\#define|\bENV) [ \t]++ (?P<macro>\w++) [ \t]++ (?!=)
      | < (?P<tag>[A-Za-z_][\w.-]*+) >
      | \b (?:set|with) (?P<setter>[A-Z_]\w*+) \( \s*+ (?!\w++\s*+[=:])
      | (?<=\() \s*+ ["'] (?P<argument>[A-Za-z_][\w.-]*+) ["'] , \s*+ (?!\w++\s*+[=:])""",
    re.VERBOSE | re.ASCII,
)
# Matches line-wrapped encoded data in a multi-line string or a YAML block scalar.
_MULTILINE_LITERAL = re.compile(
    r"""[rb]? (?:\"\"\"|'''|`(?=-----)|[|>][+-]?(?=\r?\n)) \s*+
        (?P<lines> (?: (?:\r?\n[ \t]*+)? (?:-----[A-Z ]++-----|[\w+/.-]++=*+)
                       (?=\r?\n|\"\"\"|'''|`|\Z) )++ )""",
    re.VERBOSE | re.ASCII,
)
_PEM_ARMOUR_AND_NEWLINES = re.compile(r"-----[A-Z ]++-----|\r?\n[ \t]*+")
_OPERAND = re.compile(
    r"""[rbuf]{0,2} (?P<quote>\"\"\"|'''|["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\n])*+) (?P=quote)
      | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;<>(){}\[\]])++) (?P<call>[(\[])?""",
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]++(?=["'])""")
_INTERPOLATION = re.compile(r"\$?\{(\w+)\}|\$(\w+)")

# Lowercase, uppercase, digits, symbols and whitespace: bits 0 to 4 of the Constant.kinds bitmask.
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.-]", r"\s")
]

# Common placeholders used instead of a real secret.
_PLACEHOLDER = re.compile(
    r"change_?me|example|placeholder|redacted|your[_-]|xxxx|\*\*\*|^<|\{\{|\$\{|^\$[A-Z_]+$",
    re.I,
)

# Only propagate constants with up to this many literals. Longer ones are treated as generated text.
_MAX_FOLDED_PARTS = 64


class Constant(NamedTuple):
    """Properties of a constant value and the spans of the literals it was built from."""

    length: int = 0
    kinds: int = 0
    quoted: bool = False
    placeholder: bool = False
    literals: tuple[tuple[int, int], ...] = ()


def extract_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield ``(name, constant)`` pairs, resolving references to earlier assignments."""
    constants: dict[str, Constant] = {}
    pos = 0
    while target := _TARGET.search(text, pos):
        name = target[target.lastgroup]
        value, pos = _parse_constant_expression(text, target.end(), constants)
        if target.lastgroup not in ("setter", "argument"):
            constants[name] = (
                value if len(value.literals) <= _MAX_FOLDED_PARTS else Constant()
            )
        if value.literals:
            yield name, value


def _parse_constant_expression(
    text: str, pos: int, constants: dict[str, Constant]
) -> tuple[Constant, int]:
    """Parse the constant prefix of the expression at ``pos``; return it and the end offset."""
    if multiline := _MULTILINE_LITERAL.match(text, pos):
        return (
            _parse_literal(text, *multiline.span("lines"), quoted=True),
            multiline.end(),
        )
    parts = []
    while operand := _OPERAND.match(text, pos):
        pos = operand.end()
        if operand["call"]:
            break
        parts += _parse_operand(text, operand, constants)
        if not (operator := _CONCATENATION.match(text, pos)):
            break
        pos = operator.end()
    return _concat_constants(parts), pos


def _parse_operand(
    text: str, operand: re.Match, constants: dict[str, Constant]
) -> Iterator[Constant]:
    if operand["bare"] in constants:
        yield constants[operand["bare"]]
        return
    quoted = operand["bare"] is None
    start, end = operand.span("quoted" if quoted else "bare")
    for reference in _INTERPOLATION.finditer(text, start, end):
        if (name := reference[reference.lastindex]) in constants:
            yield _parse_literal(text, start, reference.start(), quoted)
            yield constants[name]
            start = reference.end()
    yield _parse_literal(text, start, end, quoted)


def _concat_constants(parts: Sequence[Constant]) -> Constant:
    return Constant(
        sum(part.length for part in parts),
        reduce(or_, (part.kinds for part in parts), 0),
        any(part.quoted for part in parts),
        any(part.placeholder for part in parts),
        tuple(literal for part in parts for literal in part.literals),
    )


def _parse_literal(text: str, start: int, end: int, quoted: bool) -> Constant:
    if not (content := _PEM_ARMOUR_AND_NEWLINES.sub("", text[start:end])):
        return Constant()
    kinds = sum(
        1 << bit
        for bit, pattern in enumerate(_CHARACTER_CLASSES)
        if pattern.search(content)
    )
    is_placeholder = _PLACEHOLDER.search(content) is not None
    return Constant(len(content), kinds, quoted, is_placeholder, ((start, end),))
