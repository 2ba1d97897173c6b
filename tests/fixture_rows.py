"""Small invented inputs covering the matching, ordering and missing-value rules.

All rows are made up for the tests. Brute-force versions of the jobs, written in plain
Python over the same rows, give the expected results.
"""

import datetime as dt

from termgraph.sources.tables import PUBMED_SCHEMA, TRIALS_SCHEMA

TS = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)

DRUGS = [
    ("A01", "ALPHAZOL"),
    ("A02", "BETAMIX"),
    ("B01", "OL"),
    ("B02", "BETAMIX"),
    ("C01", "UNUSED"),
    ("C02", ""),
    (None, None),
    ("D01", "100%"),
    ("D02", "A.B"),
    ("E01", "alphazol"),
    ("E02", "ÉTHER"),
    ("F01", "   "),
]

TRIALS = [
    ("NCT1", "Sleep after Alphazol: a diary", "9 June 2021", "J One", "trials/a.csv", 1, TS),
    ("NCT2", "Does alphazol taste bitter?", "06/09/2021", "J One", "trials/a.csv", 2, TS),
    ("NCT3", "ALPHAZOL (tablet or syrup)", "2021-06-09", "J One", "trials/a.csv", 3, TS),
    ("NCT4", "Alphazol with betamix; alphazol without", "17/11/2021", None, "trials/a.csv", 4, TS),
    ("NCT5", None, "2020-02-02", "J Two", "trials/a.csv", 5, TS),
    ("", "  ", "", "J Two", "trials/b.csv", 1, TS),
    ("NCT7", "éther of the olive   grove", " 2019-12-31 ", "J Two", "trials/b.csv", 2, TS),
]

PUBMED = [
    ("1", "Betamix study", "02/01/2019", "J One", "pubmed/b.csv", 1, TS),
    ("1", "Betamix study", "02/01/2019", "J One", "pubmed/b.csv", 1, TS),
    ("2", "100% AXB sure", "2020-03-03", "J Three", "pubmed/b.csv", 2, TS),
    ("3", "A.B testing", "3 Mar 2020", "J Three\\xc3\\x28", "pubmed/b.csv", 3, TS),
    ("4", "Alphazol dose", None, "J Three", "pubmed/a.csv", 9, TS),
    ("5", "Nothing here", "2020-01-01", "", "pubmed/a.csv", 10, TS),
]


def frames(spark):
    drugs = spark.createDataFrame(DRUGS, "atccode string, drug string")
    trials = spark.createDataFrame(TRIALS, TRIALS_SCHEMA)
    pubmed = spark.createDataFrame(PUBMED, PUBMED_SCHEMA)
    return drugs, trials, pubmed


_FORMS = ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d %B %Y", "%d %b %Y"]


def parse(s):
    if s is None or s.strip() == "":
        return None
    for f in _FORMS:
        try:
            return dt.datetime.strptime(s.strip(), f).date()
        except ValueError:
            pass
    raise ValueError(s)


def blank_null(v):
    return None if v == "" else v


def publications():
    out = []
    for kind, rows in (("trial", TRIALS), ("pubmed", PUBMED)):
        for i, t, d, j, f, n, _ in rows:
            out.append((kind, blank_null(i), blank_null(t), parse(d), blank_null(j), f, n))
    return out


def mentions():
    """(atccode, drug, kind, id, title, date, journal, source_file, line_no) by brute force."""
    out = []
    for a, d in DRUGS:
        if not d:
            continue
        for kind, i, t, day, j, f, n in publications():
            if t is not None and d.lower() in t.lower():
                out.append((a, d, kind, i, t, day, j, f, n))
    return out


def graph():
    """drug -> journal -> {'trial': [(title, date)], 'pubmed': [...]} with lists in file order."""
    g = {}
    for a, d, kind, i, t, day, j, f, n in sorted(mentions(), key=lambda m: (m[7], m[8])):
        if not j:
            continue
        e = g.setdefault(d, {}).setdefault(j, {"trial": [], "pubmed": []})
        e[kind].append((t, day))
    return g
