"""The manifest lexer, on manifests made up for the test."""

import pytest

from regscope.functions.manifest import elements

CASES = [
    ("class web inherits ext::params { include apt, ntp }",
     [("own", "web"), ("classes", "ext::params"), ("classes", "apt"), ("classes", "ntp")]),
    ("include('a')\ncontain ['b::c', \"d\"]\nrequire ::top", [("classes", c) for c in ("a", "b::c", "d", "top")]),
    ("class { ['a', 'b']: x => 1 }", [("classes", "a"), ("classes", "b")]),
    # Code inside texts, and texts inside that code.
    ('$u = "v ${foo(\'x\')} w ${bar} ${baz.size}"', [("functions", "foo"), ("functions", "size")]),
    ('$u = "${merge({a => "in ${deep(\'}\')}"}, $y)} include x"', [("functions", "merge"), ("functions", "deep")]),
    ('$u = "\\${no(1)} $also(2)"', []),
    # Calls without brackets.
    ('notice "hello"\nfail $x', [("functions", "notice"), ("functions", "fail")]),
    # Heredocs: text, with code only if the tag is quoted, two on one line.
    ("$t = @(END)\n  include no ${no(1)}\n  | END\ninclude yes", [("classes", "yes")]),
    ('$t = @("END"/L)\n  include no ${yes(1)} "\n  |- END\ninclude b', [("functions", "yes"), ("classes", "b")]),
    ("f(@(A), @(B))\n  g(1)\n  A\n  h(1)\n  B\ni(1)", [("functions", "f"), ("functions", "i")]),
    # Resources, and what only looks like them.
    ("file { '/x': require => Package['y'] }\n@@user { $n: }\na::b { \"${c}\": }", [("types", t) for t in ("file", "user", "a::b")]),
    ("$h = { 'a' => 1 }\nif $x { $y = 2 }\nFile { mode => '1' }\ncase $o { 'b': { } default: { } }", []),
    ("node 'n' { }\nnode web { }\ntype A = String\ndefine d($p = f()) { }\nfunction g() { }",
     [("own", "d"), ("functions", "f"), ("own", "g")]),
    # Comments, patterns and divisions.
    ("# include a\n/* include b */ if $x =~ /include '\\/ \"/ { c(1) }", [("functions", "c")]),
    ("$x = 8 / 2 / g(1)\ncase $s { /h(1)/: { } }", [("functions", "g")]),
    # Cut files count up to the cut.
    ("include a\n$x = 'cut include b", [("classes", "a")]),
    ('include a\n$x = "cut ${b(1', [("classes", "a"), ("functions", "b")]),
    ("include a /* cut", [("classes", "a")]), ("", []), (None, []),
]


@pytest.mark.parametrize("text,want", CASES)
def test_elements(text, want):
    assert elements(text) == want


def test_deep_nesting_is_read_without_recursion():
    text = '"${f(' * 3000 + "1" + ')}"' * 3000
    assert elements(text) == [("functions", "f")] * 3000
