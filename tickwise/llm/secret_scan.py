"""Secret scanning: long strings and values given to naming words are proposed, a random forest removes the false ones.

The forest sees what tells keys from other long strings: length, how often the kind of character changes, how many
different characters there are, how much of the string dictionary words cover, whether it is part of a path, which words
stand beside it, and whether it has the form of a known kind of token or of program code. It is trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import let, spans

#: Words found in placeholders, names and paths rather than in keys.
DICTIONARY = ("account|admin|build|changeme|client|com|config|data|default|demo|dev|example|file|foo|home|html|http|https|"
              "image|index|key|lib|local|main|name|net|org|password|prod|release|sample|secret|server|src|test|token|user|"
              "usr|value|version|www|xxx+|your")
NAMING = r"(?:api[_ -]?key|access[_ -]?key|auth(?!or(?!i))|bearer|credential|passw(?:or)?d|private[_ -]?key|secret|token)"
#: What is assigned to a naming word: up to a space, a quote or the next URL parameter, without closing punctuation.
_ASSIGNED = (rf"(?<=[\s:=\"'])(?<=(?i:{NAMING})[A-Za-z0-9_-]{{0,16}}[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?)"
             r"[^\s\"'<>&=:][^\s\"'<>&]{3,}(?:&(?![A-Za-z0-9_]+=)[^\s\"'<>&]*+)*+(?<![.,;:)])")
#: The password in an address such as scheme://user:password@host.
_IN_ADDRESS = r"(?<=://[^\s/:@]{1,40}:)[^\s/@]{4,}(?=@)"
#: Sixteen or more key characters; equals signs can only end them.
_LONG = r"(?<![A-Za-z0-9_+/.-])[A-Za-z0-9_+/.-]{16,}+(?:={1,2}(?![A-Za-z0-9_+/=.-]))?+"
CANDIDATE = rf"{_ASSIGNED}|{_IN_ADDRESS}|{_LONG}"
#: Texts without a match of this have long candidates only; the others are costly to look for at every character.
_POINTED_AT = rf"(?i:{NAMING})[A-Za-z0-9_-]{{0,16}}[\"']?\s{{0,3}}[:=]|://[^\s/:@]+:[^\s/@]+@"
#: Beginnings that services give to their tokens, and web tokens of two or three parts.
KNOWN = (r"^(?:AIza|AKIA|ASIA|gh[opsu]_|github_pat_|glpat-|hf_|npm_|[prs]k_live_|SG\.|sk-|xox[abprs]-)[A-Za-z0-9_.-]{12,}"
         r"|^eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
#: Names joined by dots, as in program code.
CODE = r"^[A-Za-z_][a-z_]*(?:\.[A-Za-z_]+)+[\[(]?"
OTHER = r"(?:checksum|commit|digest|etag|guid|hash|isbn|md5|order|phone|revision|sha-?[0-9]*|tracking|url|uuid|version)"

FEATURES = ("length", "changes", "variety", "digits", "capitals", "covered", "path", "uuid", "named", "assigned", "other",
            "known", "code", "address")


def _share(match: Column, without: str) -> Column:
    """Share of ``match`` that stays once everything matching ``without`` is removed."""
    return F.length(F.regexp_replace(match, without, "")) / F.length(match)


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's features to findings with columns ``before``, ``match`` and ``after`` (null: empty)."""
    match = F.coalesce(F.col("match"), F.lit("?"))
    before = F.lower(F.substring(F.coalesce("before", F.lit("")), -24, 24))
    changes = F.length(F.regexp_replace(match, "(?:[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+)", "x"))
    return findings.withColumns({
        "length": F.length(match).cast("double"),
        "changes": changes / F.length(match),
        "variety": F.size(F.array_distinct(F.split(match, ""))) / F.length(match),
        "digits": _share(match, "[^0-9]+"),
        "capitals": _share(match, "[^A-Z]+"),
        "covered": 1 - _share(match, f"(?i)(?:{DICTIONARY})"),
        "path": (match.rlike(r"/.*/|^[./]|\.[a-z]{2,4}$") | before.rlike("[/@]$")).cast("double"),
        "uuid": match.rlike("^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$").cast("double"),
        "named": before.rlike(NAMING).cast("double"),
        "assigned": before.rlike(r"[:=]\s*[\"']?$").cast("double"),
        "other": before.rlike(OTHER).cast("double"),
        "known": match.rlike(KNOWN).cast("double"),
        "code": match.rlike(CODE + "$").cast("double"),
        "address": before.rlike("://[^ /:@]+:$").cast("double"),
    })


def fit(findings: DataFrame, trees: int = 40, depth: int = 8, seed: int = 7) -> PipelineModel:
    """Train the forest on findings (``before``, ``match``, ``after``) whose ``label`` is 1 for real secrets."""
    ready = with_features(findings.where("label is not null")).withColumn("label", F.col("label").cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="_features")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="_features"), forest]).fit(ready)


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate string of every text with its place (code points) and neighbourhood."""
    def with_neighbour(found: Column) -> Column:
        # A name right before its value can be a candidate too; the value still needs to see it.
        return F.transform(found, lambda s, i: s.withField("before", F.substring(
            F.concat_ws("", F.get(found, i - 1)["match"], s["before"]), -48, 48)))

    found = let(let(F.coalesce(F.col(text), F.lit("")), lambda t: F.when(t.rlike(_POINTED_AT), spans(t, CANDIDATE)).otherwise(
        spans(t, _LONG))), with_neighbour)
    return docs.select(F.col(key).alias("key"), F.explode(found).alias("s")).select(F.col("key").alias(key), "s.*")


def find_secrets(docs: DataFrame, model: PipelineModel, key: str = "doc_id", text: str = "text",
                 least: float = 0.5) -> DataFrame:
    """``key``, ``start``, ``stop``, ``match`` and ``score`` of the strings that the forest takes for secrets.

    Null and empty texts have none; a secret that occurs twice is reported at both places.
    """
    scored = model.transform(with_features(candidates(docs, key, text)))
    return scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= least).select(
        key, "start", "stop", "match", "score")
