"""Declarations in a dependency file (a small Ruby-like language).

``declarations(text)`` returns one ``(module, type, source, version)`` tuple
per ``mod`` or ``github`` call found at any depth, both arms of a
conditional included; nothing is evaluated. This is the per-file helper that
``operators.deployment`` runs inside Spark tasks.

Rules:
* values are quoted strings, symbols (``:latest`` -> ``latest``) and option
  pairs (``:git => 'u'`` or ``git: 'u'``); any other value is recorded as
  the computed-value placeholder;
* ``mod NAME[, VERSION]``: registry (``forge``) source when the second
  argument is a string, a symbol, computed or absent; with options, ``git``
  (version from ref, tag, commit or branch), else ``svn`` (rev or revision),
  else ``boxen`` (source from repo; version), each ``latest`` without a version;
  other options declare nothing;
* ``github NAME[, VERSION][, OPTIONS]``: a ``boxen`` source named by the
  ``repo`` option, version or ``latest``;
* ``#`` outside quotes starts a comment; an unbalanced quote or bracket
  voids the whole file.
"""

from __future__ import annotations

import re

from ..defaults import COMPUTED_VALUE

_TOKEN = re.compile(
    r"""
    (?P<nl>\n)
  | (?P<ws>[ \t\r\f\v]+|\\\n)
  | (?P<comment>\#[^\n]*)
  | (?P<sq>'(?:[^'\\]|\\.)*')
  | (?P<dq>"(?:[^"\\]|\\.)*")
  | (?P<rocket>=>)
  | (?P<sym>:(?:[A-Za-z_][A-Za-z0-9_]*(?:[?!]|=(?!>))?|"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'))
  | (?P<label>[A-Za-z_][A-Za-z0-9_]*:(?!:))
  | (?P<ident>[A-Za-z_][A-Za-z0-9_]*[?!]?)
  | (?P<num>\d[\d_]*(?:\.\d+)?)
  | (?P<open>[(\[{])
  | (?P<close>[)\]}])
  | (?P<comma>,)
  | (?P<semi>;)
  | (?P<op>::|&&|\|\||[^\s\w'"\#(\[{)\]},;:]+|:)
    """,
    re.X | re.S,
)

_PAIRS = {")": "(", "]": "[", "}": "{"}
# Keywords that end an unparenthesised argument list (statement modifiers).
_STOP_WORDS = {"if", "unless", "while", "until", "do", "end", "then", "and", "or", "rescue", "else", "elsif", "when", "ensure"}
_CONTINUES = {"comma", "rocket", "op"}


class _Void(Exception):
    pass


class _Computed:
    pass


COMPUTED = _Computed()


def tokenize(text: str) -> list[tuple[str, str]]:
    """Significant tokens plus newlines; raises _Void on unbalanced input."""
    if text.startswith("﻿"):
        text = text[1:]
    out: list[tuple[str, str]] = []
    stack: list[str] = []
    pos, n = 0, len(text)
    while pos < n:
        m = _TOKEN.match(text, pos)
        if not m:
            raise _Void()
        kind = m.lastgroup
        value = m.group(kind)
        pos = m.end()
        if kind in ("ws", "comment"):
            continue
        if kind == "open":
            stack.append(value)
        elif kind == "close":
            if not stack or stack.pop() != _PAIRS[value]:
                raise _Void()
        out.append((kind, value))
    if stack:
        raise _Void()
    return out


def _unquote(kind: str, value: str):
    body = value[1:-1]
    if kind == "sq":
        return body.replace("\\\\", "\x00").replace("\\'", "'").replace("\x00", "\\")
    if "#{" in body:
        return COMPUTED
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m.group(1), m.group(1)), body)


def _value(tokens: list[tuple[str, str]]):
    """A literal value from an expression's tokens, or COMPUTED."""
    if len(tokens) == 1:
        kind, value = tokens[0]
        if kind in ("sq", "dq"):
            return _unquote(kind, value)
        if kind == "sym":
            name = value[1:]
            if name[:1] in "'\"":
                return _unquote("sq" if name[0] == "'" else "dq", name)
            return _Symbol(name)
    return COMPUTED


class _Symbol(str):
    """A symbol value; compares equal to its name."""


def _split_top(tokens, sep="comma"):
    parts, cur, depth = [], [], 0
    for t in tokens:
        if t[0] == "open":
            depth += 1
        elif t[0] == "close":
            depth -= 1
        if t[0] == sep and depth == 0:
            parts.append(cur)
            cur = []
        else:
            cur.append(t)
    parts.append(cur)
    return parts


def _pair(expr):
    """(key, value) if the expression is an option pair, else None."""
    if expr and expr[0][0] == "label":
        return expr[0][1][:-1], _value(expr[1:])
    depth = 0
    for i, t in enumerate(expr):
        if t[0] == "open":
            depth += 1
        elif t[0] == "close":
            depth -= 1
        elif t[0] == "rocket" and depth == 0:
            key = expr[:i]
            if len(key) == 1 and key[0][0] == "sym" and key[0][1][1:2] not in ("'", '"'):
                return key[0][1][1:], _value(expr[i + 1:])
            return ("\x00" + "".join(v for _, v in key)), _value(expr[i + 1:])
    return None


def _arguments(exprs):
    """Positional arguments; consecutive option pairs form one dict."""
    args: list = []
    for expr in exprs:
        if not expr:
            continue
        pair = _pair(expr)
        if pair is not None:
            if args and isinstance(args[-1], dict) and getattr(args[-1], "_open", False):
                args[-1][pair[0]] = pair[1]
            else:
                d = _Options({pair[0]: pair[1]})
                d._open = True
                args.append(d)
            continue
        if expr[0] == ("open", "{") and expr[-1] == ("close", "}"):
            d = _Options()
            for inner in _split_top(expr[1:-1]):
                p = _pair(inner) if inner else None
                if p is not None:
                    d[p[0]] = p[1]
            args.append(d)
            continue
        args.append(_value(expr))
    return args


class _Options(dict):
    _open = False


def _scalar(v):
    if v is COMPUTED:
        return COMPUTED_VALUE
    return None if v is None else str(v)


def _mod(args):
    if not args or not isinstance(args[0], str) or isinstance(args[0], _Symbol):
        return None
    name = args[0].replace("/", "-")
    second = args[1] if len(args) > 1 else None
    if not isinstance(second, dict):
        return (name, "forge", "forge", _scalar(second))
    if isinstance(second, dict):
        def first(*keys):
            for k in keys:
                if second.get(k) is not None:
                    return _scalar(second[k])
            return "latest"
        if "git" in second:
            return (name, "git", _scalar(second["git"]), first("ref", "tag", "commit", "branch"))
        if "svn" in second:
            return (name, "svn", _scalar(second["svn"]), first("rev", "revision"))
        if "boxen" in second:
            return (name, "boxen", _scalar(second.get("repo")), first("version"))
    return None


def _github(args):
    if not args or not isinstance(args[0], str) or isinstance(args[0], _Symbol):
        return None
    version = args[1] if len(args) > 1 else None
    if version is COMPUTED:
        version = COMPUTED_VALUE
    options = args[2] if len(args) > 2 else _Options()
    if version is not None and (not isinstance(version, str) or isinstance(version, _Symbol)):
        return None
    if not isinstance(options, dict):
        return None
    repo = options.get("repo")
    return (args[0].replace("/", "-"), "boxen", _scalar(repo), version if version is not None else "latest")


def _call_arguments(tokens, i):
    """Argument expressions of the call whose name is at ``i``, or None."""
    n = len(tokens)
    if i + 1 >= n:
        return None
    nxt = tokens[i + 1]
    if nxt == ("open", "("):
        depth, j = 0, i + 1
        while j < n:
            if tokens[j][0] == "open":
                depth += 1
            elif tokens[j][0] == "close":
                depth -= 1
                if depth == 0:
                    break
            j += 1
        inner = [t for t in tokens[i + 2:j] if t[0] != "nl"]
        return _split_top(inner)
    if nxt[0] not in ("sq", "dq", "sym", "label", "ident", "num", "open"):
        return None
    if nxt[0] == "ident" and nxt[1] in _STOP_WORDS:
        return None
    body, depth, j = [], 0, i + 1
    while j < n:
        kind, value = tokens[j]
        if depth == 0:
            if kind == "semi" or (kind == "ident" and value in _STOP_WORDS):
                break
            if kind == "close":
                break
            if kind == "nl":
                if body and body[-1][0] in _CONTINUES:
                    j += 1
                    continue
                break
        if kind == "open":
            depth += 1
        elif kind == "close":
            depth -= 1
        if kind != "nl":
            body.append(tokens[j])
        j += 1
    return _split_top(body)


def declarations(text: str | None) -> list[tuple[str, str, str | None, str | None]]:
    """(module, type, source, version) for every declaration in ``text``."""
    if not text:
        return []
    try:
        tokens = tokenize(text)
    except _Void:
        return []
    rows = []
    for i, (kind, value) in enumerate(tokens):
        if kind != "ident" or value not in ("mod", "github"):
            continue
        if i > 0 and tokens[i - 1] in (("op", "."), ("op", "::"), ("ident", "def")):
            continue
        exprs = _call_arguments(tokens, i)
        if exprs is None:
            continue
        args = _arguments(exprs)
        row = _mod(args) if value == "mod" else _github(args)
        if row is not None:
            rows.append(row)
    return rows
