"""Person files as pairs of a line and the row it must give. All people and the deliberate faults are made up for the tests."""

import os

from conftest import write_lines

NOTHING = (None, None, None)

#: One line for each way to write a good record; a line that gives no row has None.
READABLE = [
    ('{"office":"Lyon","age":51,"name":"Vera Holt"}', ("Vera Holt", 51, "Lyon")),
    ('\t{"name":"Wim Aalto","age":null,"office":"Oslo"}', ("Wim Aalto", None, "Oslo")),
    ("", None),
    ('{"badge":7,"name":"Xu Ferro","age":19,"office":""}', ("Xu Ferro", 19, "")),
    ('{"age":0,"name":""}', ("", 0, None)),
    ("{}", NOTHING),
]
#: One line for each kind of broken syntax, after a good one with text behind it.
BROKEN = [
    ('{"name":"Bea Orr","age":64,"office":"Graz"} #', ("Bea Orr", 64, "Graz")),
    ('{"name":"Zoe Dun";"age":20}', NOTHING),
    ("name=Abe Lund", NOTHING),
    ('{"office":"Turin","age":33', NOTHING),
]
TABLE = ["name|age|office", "Cato Wik|44|Bern", "'Dora'|9|", "Emil Roos|71|Pau"]
# Lines that are valid up to age and office and then break off, and a non-numeric age.
TRUNCATED = [
    '{"name":"Sam Tor","age":40,"office":"North"}',
    '{"age":41,"office":"South","name":"Tia',
    '{"age":42,"office":"East","na',
    '{"name":"Uma Vo","age":"forty","office":"West"}',
]


def lines(cases):
    return [line for line, _ in cases]


def expected(*files):
    return sorted((row for cases in files for _, row in cases if row is not None), key=repr)


def accepted(rows):
    """Rows with an age whose office isn't empty text."""
    return [x for x in rows if x[1] is not None and x[2] != ""]


def inbox(root):
    """A folder with both files; its rows are ``expected(READABLE, BROKEN)``."""
    folder = os.path.join(root, "inbox")
    write_lines(os.path.join(folder, "monday.jsonl"), lines(READABLE))
    write_lines(os.path.join(folder, "tuesday.jsonl"), lines(BROKEN))
    return folder
