"""Allow and block lists for the addresses of web pages.

All rules run at once over each address, as one automaton: every character of
every pattern has a bit in a wide mask, and one step of shift and mask moves all
patterns past the next byte of the address.  Masks are Python integers, which
are as many machine words long as the patterns need.

An address is judged in its canonical form, the host in lower case followed by
the path; scheme, query and fragment don't count.  There are two kinds of rules:

* a site rule names a host and the beginning of a path, and fits that host and
  its subdomains; of several that fit, the longest decides;
* where none fits, the page is blocked if one of the globs in ``blocked`` covers
  the whole address.  In a glob ``*`` stands for any run of characters and ``?``
  for one; in front of the first slash neither stands for a slash, so a pattern
  for hosts can't match inside a path.

Odd input: an address that is null or without ``://`` has an empty host and
path, fits no site rule and is allowed; repeated rows are judged each on its
own; an empty table stays empty.  Other columns are carried in ``page``.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SiteRule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for pages of ``host`` and its
    subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: Pages that hold no article: files other than pages, accounts, shops, searches.
BLOCKED = (
    "*/*.css",
    "*/*.exe",
    "*/*.gif",
    "*/*.jpeg",
    "*/*.jpg",
    "*/*.js",
    "*/*.mp3",
    "*/*.mp4",
    "*/*.png",
    "*/*.svg",
    "*/*.zip",
    "*/cart",
    "*/cart/*",
    "*/checkout*",
    "*/login*",
    "*/register*",
    "*/search*",
    "*/signup*",
    "*/wp-admin/*",
    "ads.*/*",
    "*.ads.*/*",
)


class Automaton:
    """Globs compiled to masks: ``match`` tells which of them cover a text."""

    def __init__(self, globs: Sequence[str]) -> None:
        self.step = [0] * 256  # bits that a byte may move into
        self.stay = [0] * 256  # bits that a byte may stay at
        self.start, self.ends = 0, []
        at = 0
        for glob in globs:
            self.start |= 1 << at
            in_host = True
            for char in glob:
                # A wildcard in front of the first slash stands for no slash.
                free = [b for b in range(256) if not (in_host and b == ord("/"))]
                if char == "*":
                    for b in free:
                        self.stay[b] |= 1 << at
                    continue
                if char == "?":
                    # One character: its first byte, then those that continue it.
                    at += 1
                    for b in free:
                        (self.stay if 0x80 <= b < 0xC0 else self.step)[b] |= 1 << at
                    continue
                in_host = in_host and char != "/"
                for b in char.encode():
                    at += 1
                    self.step[b] |= 1 << at
            self.ends.append(1 << at)
            at += 1

    def match(self, text: str) -> int:
        """The places reached after the whole of ``text``, one bit each."""
        now, step, stay = self.start, self.step, self.stay
        for byte in text.encode("utf-8", "replace"):
            now = (now << 1) & step[byte] | now & stay[byte]
            if not now:
                break
        return now


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def judge(pages: DataFrame, rules: Sequence[SiteRule] = (), blocked: Sequence[str] = BLOCKED, url: str = "url") -> DataFrame:
    """``page`` (the row as given), ``host``, ``path``, ``rule`` (the site rule
    that decides, if any) and ``verdict``."""
    ranked = sorted(rules, key=lambda r: -len(r.name))
    if any(c in r.name for r in ranked for c in "*?"):
        raise ValueError("site rules name hosts and paths without wildcards")
    globs = [glob for r in ranked for glob in (f"{r.name}*", f"*.{r.name}*")]
    automaton = Automaton([*globs, *blocked])
    # Both globs of a site rule, the longest rule first.
    by_site = [(r.name, r.verdict, automaton.ends[2 * i] | automaton.ends[2 * i + 1]) for i, r in enumerate(ranked)]
    refused = sum(automaton.ends[len(globs) :])

    def verdict(address: str) -> tuple[str | None, str]:
        reached = automaton.match(address)
        for name, decision, ends in by_site:
            if reached & ends:
                return name, decision
        return None, "block" if reached & refused else "allow"

    def verdicts(addresses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([verdict(a) for a in addresses], columns=["rule", "verdict"], dtype=object)

    decide = F.pandas_udf(verdicts, "rule string, verdict string")
    given = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = given.select("*", decide(F.concat("host", "path")).alias("judged"))
    return judged.select("page", "host", "path", "judged.rule", "judged.verdict")
