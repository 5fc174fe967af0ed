"""Licence detection by canonical digests of whole texts.

Texts are brought to a canonical form in which spellings, case, punctuation, spacing and copyright lines no
longer matter, and the digest of the form is joined to the digests of known licences. The same digests tell
whether a whole line of a text is a known licence notice.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spellings that mean the same in a licence, each with the form it is replaced by.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisations": "capitalizations",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
WORD = re.compile(r"[^\W_]+")
# What follows "copyright" in the terms of a licence. Where lines are broken anew, such words may begin one.
TERMS = (
    r"and|are|disclaimer|doctrines|holders?|if|including|interest|laws?|licen[cs]es?|like|line|more|notices?|of|on|or|owners?|ownership|"
    r"patent|permission|resulting|statements?|the (?:library|program|software)|then|those|treaty|also"
)
COPYRIGHT_LINE = re.compile(
    rf"\s*(?:copyright\b(?!\W*(?:{TERMS})\b)|\(c\)(?!\s*(?:[a-z]+ )?(?:must|under|the|for|to|any|if|in|representations)\b)|©|all rights reserved\W*$)",
    re.IGNORECASE,
)
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical(text: str) -> str:
    """The words of a text in lower case and one spelling, without its copyright lines."""
    lines = (line for line in text.split("\n") if not COPYRIGHT_LINE.match(line))
    return " ".join(SPELLINGS.get(word, word) for word in WORD.findall(" ".join(lines).lower()))


def digest(text: str) -> str | None:
    """SHA-256 of the canonical form; None if nothing is left of the text."""
    form = canonical(text)
    return hashlib.sha256(form.encode()).hexdigest() if form else None


@lru_cache(maxsize=1)
def known_licenses() -> tuple[tuple[str, str], ...]:
    """(licence id, text) of the texts that come with the package, one file each, named `ID.txt` or `ID~variant.txt`.

    Texts with advice on their use after the terms are known without it too, with and without the line that ends the terms.
    """
    folder = files(__package__) / "license_texts"
    found = []
    for file in sorted(folder.iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            text, name = file.read_text("utf-8"), file.name.removesuffix(".txt").partition("~")[0]
            terms, end, _ = text.partition(END_OF_TERMS)
            found += [(name, t) for t in ((text, terms + end, terms) if end else (text,))]
    return tuple(found)


def scan_licenses(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    licenses: tuple[tuple[str, str], ...] | None = None,
) -> DataFrame:
    """Licences of every document: id, text_digest, license_id, notices.

    `license_id` is the known licence that the whole text is, else null; `notices` lists the known licences that
    a whole line of it states, sorted, else it is empty. Null texts, empty ones and texts of copyright lines
    only have no digest. `licenses` defaults to those of the package; the list is a parameter of fixed size.
    """
    spark = docs.sparkSession
    # If two known texts have the same form, the first id stands for both.
    known: dict[str, str] = {}
    for name, text in licenses if licenses is not None else known_licenses():
        if (found := digest(text)) is not None:
            known.setdefault(found, name)

    @F.arrow_udf("struct<text_digest:string,notices:array<string>>")
    def scan(texts: pa.Array) -> pa.Array:
        @lru_cache(maxsize=20_000)
        def notice(line: str) -> str | None:
            return known.get(digest(line))

        rows = []
        for text in texts.to_pylist():
            lines = set(text.split("\n")) if text else ()
            rows.append({"text_digest": digest(text or ""), "notices": sorted({n for n in map(notice, lines) if n})})
        return pa.array(rows, pa.struct([("text_digest", pa.string()), ("notices", pa.list_(pa.string()))]))

    table = F.broadcast(spark.createDataFrame(list(known.items()), "known_digest string, license_id string"))
    scanned = docs.select(F.col(id_column), scan(F.col(text_column)).alias("scan")).select(id_column, "scan.*")
    return scanned.join(table, scanned["text_digest"] == table["known_digest"], "left").select(
        id_column, "text_digest", "license_id", "notices"
    )
