"""What a manifest uses and defines, read by a small lexer of the manifest language.

The language mixes code and text: a double-quoted string or a heredoc holds text,
``${...}`` inside it holds code again, which may hold strings, and so on. The lexer
keeps a stack of these modes, so that code is found wherever it stands and text is
never taken for code. ``elements`` then names what the code uses:

* classes: included, contained, required, inherited, or declared with ``class { 'x': }``;
* types: lower-case resource declarations, virtual and exported ones included;
* functions: ``name(...)``, ``value.name``, and statement functions without brackets;
* own: classes, defined types and functions that the manifest itself defines.

A file that ends inside a text or a comment counts up to there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

NAME = re.compile(r"(?:::)?[a-z]\w*(?:::[a-z]\w*)*")
_CODE = re.compile(
    r"""
    (?P<space>[ \t\r\f\v]+|\#[^\n]*|/\*.*?(?:\*/|\Z))
  | (?P<line>\n)
  | (?P<heredoc>@\(\s*(?P<quote>"?)(?P<tag>[^:/\r\n)"]+?)(?P=quote)\s*(?::[^)/\n]*)?(?:/[^)\n]*)?\))
  | (?P<single>'(?:[^'\\]|\\.)*(?:'|\Z))
  | (?P<double>")
  | (?P<var>\$(?:::)?\w+(?:::\w+)*)
  | (?P<name>(?:::)?[a-z]\w*(?:::[a-z]\w*)*)
  | (?P<ref>(?:::)?[A-Z]\w*(?:::[A-Z]\w*)*)
  | (?P<number>\d\w*(?:\.\d+)?)
  | (?P<sign>=>|\+>|.)
    """,
    re.X | re.S,
)
_REGEX = re.compile(r"/(?:[^/\\\n]|\\.)+/")
_TEXT = {True: re.compile(r"(?:[^\\$]|\\.|\$(?!\{))*", re.S), False: re.compile(r'(?:[^"\\$]|\\.|\$(?!\{))*', re.S)}

KEYWORDS = {
    "and", "case", "class", "contain", "default", "define", "else", "elsif", "false", "function", "if", "in", "include",
    "inherits", "node", "or", "plan", "require", "true", "type", "undef", "unless",
}
_DEFINES = {"class", "define", "function", "plan", "node", "type"}
# The only functions that the language lets stand without brackets, besides those that take classes.
STATEMENTS = {"debug", "err", "fail", "import", "info", "notice", "realize", "tag", "warning"}
_VALUES = {"var", "text", "number", "ref", "name"}

Token = tuple[str, str | None]


def _heredoc_end(text: str, start: int, tag: str) -> tuple[int, int]:
    """Where a heredoc's text ends and where the code goes on."""
    mark = re.compile(rf"^[ \t]*\|?[ \t]*-?[ \t]*{re.escape(tag.strip())}[ \t\r]*$", re.M).search(text, start)
    return mark.span() if mark else (len(text), len(text))


def tokens(text: str) -> list[Token]:
    """The code of ``text`` as (kind, value). ``${`` and ``}$`` enclose code inside a text; the text itself follows."""
    out: list[Token] = []
    # Code: [None, open braces]. Text: [end of a heredoc or -1, its start or -1 once it holds code, where the code goes on].
    stack: list[list] = [[None, 0]]
    waiting: list[tuple[str, bool]] = []
    at, size = 0, len(text)
    while at < size:
        mode = stack[-1]
        if mode[0] is not None:
            end, start, after = mode
            at = _TEXT[end >= 0].match(text, at, end if end >= 0 else size).end()
            if text.startswith("${", at) and (end < 0 or at < end):
                mode[1] = -1
                stack.append([None, 0])
                out.append(("sign", "${"))
                at += 2
            else:
                stack.pop()
                if end < 0:
                    out.append(("text", text[start:at] if start >= 0 else None))
                at = after if end >= 0 else at + 1
            continue
        found = _CODE.match(text, at)
        kind, value = found.lastgroup, found.group()
        if found["heredoc"]:
            waiting.append((found["tag"], bool(found["quote"])))
            out.append(("text", None))
        elif kind == "double":
            stack.append([-1, found.end(), 0])
        elif kind == "single":
            out.append(("text", value[1:-1]))
        elif kind == "line" and waiting:
            tag, holds_code = waiting.pop(0)
            end, after = _heredoc_end(text, found.end(), tag)
            if holds_code:
                stack.append([end, -1, after])
                at = found.end()
            else:
                at = after
            continue
        elif value == "/" and not (out and (out[-1][0] in _VALUES and out[-1][1] not in KEYWORDS or out[-1][1] in (")", "]"))):
            pattern = _REGEX.match(text, at)
            if pattern:
                out.append(("text", None))
                at = pattern.end()
                continue
        elif kind == "sign" and value == "}" and mode[1] == 0 and len(stack) > 1:
            stack.pop()
            out.append(("sign", "}$"))
        elif kind not in ("space", "line"):
            mode[1] += {"{": 1, "}": -1}.get(value, 0)
            out.append((kind, value))
        at = found.end()
    return out


def _names(code: list[Token], at: int) -> Iterator[str]:
    """The names of a list that starts at ``at``, with or without brackets."""
    while at < len(code) and code[at][1] in ("(", "["):
        at += 1
    while at < len(code):
        kind, value = code[at]
        if kind in ("name", "text") and value and NAME.fullmatch(value):
            yield value
        elif kind not in ("text", "var", "ref"):
            return
        at += 1
        while at < len(code) and code[at] == ("sign", "]"):
            at += 1
        if at >= len(code) or code[at] != ("sign", ","):
            return
        at += 1
        while at < len(code) and code[at] == ("sign", "["):
            at += 1


def _is_resource(code: list[Token], brace: int) -> bool:
    """Whether a resource's title, and not a hash, a body of code or nothing, follows the brace."""
    kind, value = code[brace + 1] if brace + 1 < len(code) else ("sign", "}")
    after = code[brace + 2][1] if brace + 2 < len(code) else None
    if kind in ("text", "name", "ref"):
        return after not in ("=>", "(", "{") if kind == "text" else after == ":"
    return kind == "var" and after not in ("=", ".", "=>") or value in ("[", "${")


def elements(text: str | None) -> list[tuple[str, str]]:
    """(kind, name) of everything that a manifest uses or defines, once for each place."""
    code = tokens(text or "")
    found: list[tuple[str, str]] = []
    for at, (kind, value) in enumerate(code):
        if kind != "name":
            continue
        before = code[at - 1][1] if at else None
        after_kind, after = code[at + 1] if at + 1 < len(code) else (None, None)
        name = value.removeprefix("::")
        if before == "." and at > 1:
            found.append(("functions", name))
        elif after in ("=>", "+>") or before == "${" and after != "(":
            continue  # an attribute, or a variable inside a text
        elif before in _DEFINES and value not in KEYWORDS:
            if before not in ("node", "type"):
                found.append(("own", name))
        elif before == "inherits":
            found.append(("classes", name))
        elif value == "class" and after == "{":
            found += [("classes", n.removeprefix("::")) for n in _names(code, at + 2)]
        elif value in ("include", "contain", "require"):
            found += [("classes", n.removeprefix("::")) for n in _names(code, at + 1)]
        elif value in KEYWORDS:
            continue
        elif after == "(":
            found.append(("functions", name))
        elif after == "{" and before not in ("case", "if", "elsif", "unless", "in") and _is_resource(code, at + 1):
            found.append(("types", name))
        elif value in STATEMENTS and (after_kind in _VALUES or after in ("[", "${")):
            found.append(("functions", name))
    return found
