"""Fingerprint documents with Merkle trees, using only SQL expressions.

The leaves are newline-delimited paragraphs, grouped into sections by content-defined chunking. A
section ends after a blank paragraph or one whose hash starts with certain digits, so texts without
blank lines still have sections and an insertion only affects its own boundary. The root is the hash
of the section hashes, and two texts are equal if and only if their roots match. When they differ,
only unmatched sections are searched for edited paragraphs. Each leaf also stores one fingerprint
per clause, used to measure how much of an edited paragraph is unchanged.

The text and tree functions take and return SQL expressions, such as a column name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import literal, quoted
from tallyfit.llm.sql_arrays import let, running_sum
from tallyfit.llm.tables import VALID_TEXT_SQL

# A paragraph hash below this threshold ends a section (one in eight on average).
_SECTION_BOUNDARY_THRESHOLD = "2"
# A clause ends after punctuation in any script, or before its length would overflow one byte.
_CLAUSE_PATTERN = r"(?s)(?=.)\P{Po}{0,250}+\p{Po}{0,5}+"
_LENGTH_MASK = 255


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the root hash as ``fingerprint``, and the full :func:`tree`.

    Null text is treated as empty, and long texts are hashed in full. Rows are not deduplicated,
    empty input returns no rows, and other columns are ignored.
    """
    trees_df = docs.selectExpr("doc_id", f"{tree(VALID_TEXT_SQL)} AS tree")
    return trees_df.selectExpr("doc_id", "tree.root AS fingerprint", "tree")


def compare_versions(docs: DataFrame, *versions: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and :func:`compare` it with other text columns.

    Each column in ``versions`` produces a ``<version>_comparison`` column. Existing columns with
    the same names are replaced. Rows are otherwise handled as in :func:`fingerprint_documents`.
    """
    trees = {name: tree(f"make_valid_utf8({quoted(name)})") for name in versions}
    comparisons = {
        f"{name}_comparison": F.expr(compare("fingerprint", trees[name]))
        for name in trees
    }
    trees_df = docs.withColumn("fingerprint", F.expr(tree(VALID_TEXT_SQL)))
    return trees_df.withColumns(
        comparisons | {"fingerprint": F.col("fingerprint.root")}
    )


def tree(text: str) -> str:
    """Build SQL for a Merkle tree struct: ``root`` hash, total paragraph ``n_chars`` and ``sections``.

    Each section has a ``hash`` and ``paragraphs``. Each paragraph has a ``hash``, and ``start`` and
    exclusive ``end`` offsets in code points. Hashes are hex SHA-256, with the input prefixed by
    level to prevent collisions across levels. A paragraph's ``clauses`` are integers that pack a
    56-bit hash and an 8-bit length.
    """
    clauses = f"""transform(regexp_extract_all(line, {literal(_CLAUSE_PATTERN)}, 0),
        clause -> xxhash64(clause) & ~{_LENGTH_MASK} | length(clause))"""
    leaf = f"""struct(sha2(concat('paragraph:', line), 256) AS hash,
        starts[i] AS start, starts[i + 1] - 1 AS end, {clauses} AS clauses)"""
    is_boundary = f"""i = 0 OR i = size(leaves) OR lines[i - 1] IN ('', '\\r')
        OR leaves[i - 1].hash < '{_SECTION_BOUNDARY_THRESHOLD}'"""
    section = let(
        {"members": "transform(sequence(cuts[n - 1], cuts[n] - 1), i -> leaves[i])"},
        f"struct({_node_hash_sql('section', 'members')} AS hash, members AS paragraphs)",
    )
    return let(
        {
            "lines": f"split(nvl({text}, ''), '\\n')",
            "starts": running_sum("transform(lines, line -> length(line) + 1)"),
            "leaves": f"transform(lines, (line, i) -> {leaf})",
            "cuts": f"filter(sequence(0, size(leaves)), i -> {is_boundary})",
            "branches": f"transform(sequence(1, size(cuts) - 1), n -> {section})",
        },
        f"""struct({_node_hash_sql("document", "branches")} AS root,
            bigint(element_at(starts, -1) - size(lines)) AS n_chars, branches AS sections)""",
    )


def compare(old_tree: str, new_tree: str) -> str:
    """Build SQL for a diff struct: ``new_root``, ``equal``, ``likeness``, ``removed`` and ``added``.

    Moved or duplicated paragraphs do not count as edits. ``likeness`` is the fraction of characters
    across both texts, excluding newlines, that belong to unchanged paragraphs or to distinct clauses
    shared by the removed and added paragraphs. It is 1 for equal texts, including empty ones.
    The result is null if either tree is null.
    """
    edited_chars = (
        "aggregate(concat(removed, added), 0L, (sum, p) -> sum + p.end - p.start)"
    )
    shared_clauses = "array_intersect(flatten(removed.clauses), flatten(added.clauses))"
    shared_chars = f"aggregate({shared_clauses}, 0L, (sum, clause) -> sum + (clause & {_LENGTH_MASK}))"
    similarity = f"nvl(1 - try_divide({edited_chars} - 2 * {shared_chars}, was.n_chars + now.n_chars), 0)"
    comparison = let(
        {
            "removed": _diff_paragraphs_sql("was", "now"),
            "added": _diff_paragraphs_sql("now", "was"),
        },
        f"""struct(now.root AS new_root, was.root = now.root AS equal,
            IF(was.root = now.root, 1D, {similarity}) AS likeness,
            {_spans_sql("removed")} AS removed, {_spans_sql("added")} AS added)""",
    )
    compare_lambda = f"(was, now) -> IF(was IS NULL OR now IS NULL, NULL, {comparison})"
    return f"zip_with(array({old_tree}), array({new_tree}), {compare_lambda})[0]"


def _diff_paragraphs_sql(left_tree: str, right_tree: str) -> str:
    """Build SQL for the paragraphs in ``left_tree`` that are missing from ``right_tree``."""
    unmatched_sections = _unmatched_nodes_sql(
        f"{left_tree}.sections", f"{right_tree}.sections"
    )
    paragraphs = _unmatched_nodes_sql(
        f"flatten({unmatched_sections}.paragraphs)",
        f"flatten({right_tree}.sections.paragraphs)",
    )
    return f"IF({left_tree}.root = {right_tree}.root, array(), {paragraphs})"


def _spans_sql(paragraphs: str) -> str:
    return f"transform({paragraphs}, p -> struct(p.start AS start, p.end AS end))"


def _node_hash_sql(level: str, children: str) -> str:
    return f"sha2(concat_ws(':', '{level}', {children}.hash), 256)"


def _unmatched_nodes_sql(nodes: str, other_nodes: str) -> str:
    """Build SQL for the ``nodes`` whose hash is not in ``other_nodes``, using binary search."""
    search_step = "IF(get(known, place + step) <= node.hash, place + step, place)"
    nearest_hash = f"known[aggregate(steps, 0, (place, step) -> {search_step})]"
    return let(
        {
            "known": f"sort_array({other_nodes}.hash)",
            "steps": "transform(sequence(int(log2(size(known))), 0), bit -> shiftleft(1, bit))",
        },
        f"filter({nodes}, node -> {nearest_hash} != node.hash)",
    )
