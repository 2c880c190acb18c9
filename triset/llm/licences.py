"""Licence scan: whole texts and runs of whole lines looked up among the digests of known licence texts.

Two texts that differ only in case, punctuation, white space, copyright lines or equivalent
spellings have the same canonical form, and the SHA-256 of that form is the key of a hash join.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.llm.batches import slices, texts_of

#: words that count as the same in licence texts: variant -> kept spelling
EQUIVALENT = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "catalogue": "catalog",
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
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
    "noncommercial": "non commercial",
    "sublicense": "sub license",
    "sublicence": "sub license",
    "http": "https",
}

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software. THE "
    "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
    "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies. "
)
_ISC_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)
_APACHE_NOTICE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
    "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License."
)

_BSD_2_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
_BSD_3_TERMS = _BSD_2_TERMS + (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: (SPDX identifier, text): whole licences, file headers and one-line statements
KNOWN_LICENCES = [
    ("MIT", _MIT_GRANT),
    ("MIT", "The MIT License (MIT) " + _MIT_GRANT),
    ("MIT", "MIT License " + _MIT_GRANT),
    ("ISC", _ISC_GRANT + _ISC_WARRANTY),
    ("ISC", "ISC License " + _ISC_GRANT + _ISC_WARRANTY),
    ("0BSD", _ISC_GRANT.split(", provided")[0] + ". " + _ISC_WARRANTY),
    ("Apache-2.0", _APACHE_NOTICE),
    *[(name, title + form.replace("1. ", one).replace("2. ", two).replace("3. ", three))
      for name, terms, titles in (("BSD-2-Clause", _BSD_2_TERMS, ["", "BSD 2-Clause License "]), ("BSD-3-Clause", _BSD_3_TERMS, ["", "BSD 3-Clause License "]))
      for title in titles for one, two, three in (("1. ", "2. ", "3. "), ("", "", ""))
      for form in (terms + _BSD_WARRANTY, terms + _BSD_WARRANTY.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"))],
    *[(name, f"{start} {title}.") for name, titles in {
        "MIT": ["the MIT License"],
        "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
        "BSD-2-Clause": ["the BSD 2-Clause License"],
        "BSD-3-Clause": ["the BSD 3-Clause License"],
        "MPL-2.0": ["the Mozilla Public License, version 2.0"],
        "GPL-2.0-only": ["the GNU General Public License, version 2"],
        "GPL-3.0-only": ["the GNU General Public License, version 3"],
        "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
        "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3"],
        "CC0-1.0": ["CC0 1.0"],
        "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
        "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
        "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    }.items() for title in titles for start in (
        "Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under", "This file is licensed under")],
]

#: (SPDX identifier, first word, words, digest) of long licences in canonical form, with and without their appendix
LONG_LICENCES = [
    ("Apache-2.0", "apache", 1597, "144ca31b7a56f6065bd71bcdd1dde8fab5319b9e24b39c4aa4bff913a731e6cf"),
    ("Apache-2.0", "apache", 1420, "fa40bf38f643764243646ee69b5e4c4e58371fc89eea9e4e3b88087cdaa68e0c"),
    ("Apache-2.0", "apache", 1415, "b8b3e95287e3af0b5871176de302da293cb91fa3e3bff20a5337577d30e45084"),
    ("MPL-2.0", "mozilla", 2415, "65e5ea7e7aabea256b43bc21ff89fec8190b6eef07c765441d42d48a93f8b5ef"),
    ("GPL-2.0-only", "gnu", 2978, "652aa03b0e13f5393ad2f49e9e203ef509d88747d904ab36b7ff23bc92c4a6f6"),
    ("GPL-2.0-only", "gnu", 2507, "556e1aeccc7c80efead9e3ea7de1a97d6750abd7a671ad06221f910b2523f6ec"),
    ("GPL-2.0-only", "gnu", 2502, "ec8eeac12ebc834f0bb39d18116e2bfd549ce6c1146b1a08e4fd15131de7452f"),
    ("GPL-3.0-only", "gnu", 5684, "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68"),
    ("GPL-3.0-only", "gnu", 5241, "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636"),
    ("GPL-3.0-only", "gnu", 5236, "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191"),
    ("LGPL-3.0-only", "gnu", 1231, "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("CC0-1.0", "creative", 1088, "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f"),
]

#: not the word at the start of a wrapped line of the licence itself
_COPYRIGHT = re.compile(r"[^\w(©]*(?:copyright\b(?=.*(?:\(c\)|©|\d{4}))|\(c\)|©)|[\W_]*all rights reserved[\W_]*$")
_STATEMENT = re.compile("licen[cs]e|permission|redistribution|under ", re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+")


def canonical(text: str) -> str:
    """Lower case, no copyright lines, only letters and digits between single spaces, one spelling per word."""
    text = text.lower()
    if "copyright" in text or "(c)" in text or "©" in text or "all rights" in text:
        text = "\n".join(line for line in text.split("\n") if not _COPYRIGHT.match(line))
    return " ".join([EQUIVALENT.get(word, word) for word in _WORD.findall(text)])


def digest(text: str) -> str:
    return hashlib.sha256(canonical(text).encode()).hexdigest()


def scan_licences(docs: DataFrame, licences: list[tuple[str, str]] = KNOWN_LICENCES) -> DataFrame:
    """doc_id, digest, licence and line_licences for every row of ``docs``.

    ``licence`` names the known text that the entire document equals, in canonical form; null if
    there is none. ``line_licences`` lists, sorted and without repeats, those that one or more entire
    lines equal, for statements, file headers and licences inside longer documents. Texts without
    letters or digits, and null texts, match nothing. LONG_LICENCES are always known.
    """
    by_digest = {key: name for name, _, _, key in LONG_LICENCES}
    lengths: dict[str, set[int]] = {}  # of the known texts that start with a word
    for _, word, n, _ in LONG_LICENCES:
        lengths.setdefault(word, set()).add(n)
    for name, text in sorted(licences, reverse=True):
        words = canonical(text).split()
        if words:
            by_digest[digest(text)] = name
            lengths.setdefault(words[0], set()).add(len(words))

    def stated(text: str) -> list[str]:
        """Known texts that a run of whole lines equals."""
        if not _STATEMENT.search(text):
            return []
        words, starts = [], []
        for line in text.split("\n"):
            found = canonical(line).split()
            if found:
                starts.append(len(words))
                words += found
        edges = {*starts, len(words)}
        runs = {" ".join(words[i : i + n]) for i in starts for n in lengths.get(words[i], ()) if i + n in edges}
        return sorted({by_digest[d] for d in (hashlib.sha256(run.encode()).hexdigest() for run in runs) if d in by_digest})

    def scanned(batches):
        for batch in slices(batches):
            texts = [t.decode() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(digest, texts), pa.string()), pa.array(map(stated, texts), pa.list_(pa.string()))],
                ["doc_id", "digest", "line_licences"])

    rows = docs.select("doc_id", "text").mapInArrow(scanned, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest string, line_licences array<string>")
    known = docs.sparkSession.createDataFrame(list(by_digest.items()), "digest string, licence string")  # one row for each known text
    return rows.join(F.broadcast(known), "digest", "left").select("doc_id", "digest", "licence", "line_licences")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence of every document: see ``scan_licences``."""
    return scan_licences(spark.read.parquet(f"{tables}/documents.parquet"))
