"""Tests for recommendation payloads, validated with an independent JSON parser."""

import json

import pytest
from pyspark.sql.functions import col

from dealmill.functions.payloads import serialize_json
from dealmill.operators.recommendations import (
    assign_cid,
    clean_lists,
    build_payload_documents,
    serialize_payloads,
)
from dealmill.plans.payloads import (
    read_payload_files,
    write_payload_file,
    write_payload_files,
    write_payloads,
)
from dealmill.queries import payload_steps
from dealmill.schemas import PAYLOAD_ITEM
from dealmill.sources import storage
from dealmill.sources.json_files import read_document_texts
from dealmill.sources.tables import Sources, get_table_path
from tests.tables import collect_column, make_df, rows_of


@pytest.fixture(scope="module")
def lists(spark, awkward_dir):
    return Sources.in_folder(spark, awkward_dir).recommendations


def _split_product_ids(text: str | None) -> list[str]:
    return [] if text is None else text.split(",")


def _collect_product_id_lists(recommendations_df) -> list[list[str]]:
    return sorted(
        map(_split_product_ids, collect_column(recommendations_df, "prod_id"))
    )


def _get_product_ids(document: dict) -> list[str]:
    return [item["p"] for item in document["data"]["items"]]


def test_written_documents_match_returned_documents_and_field_order(
    spark, awkward_dir, lists, tmp_path
):
    returned_df = write_payloads(
        spark, get_table_path(awkward_dir, "recommendations"), tmp_path / "out", seed=1
    )
    documents = [
        json.loads(line)
        for line in collect_column(spark.read.text(f"{tmp_path}/out"), "value")
    ]
    assert sorted(map(_get_product_ids, documents)) == _collect_product_id_lists(lists)
    returned_documents = (
        row.document.asDict(recursive=True) for row in returned_df.collect()
    )
    assert sorted(map(json.dumps, documents)) == sorted(
        map(json.dumps, returned_documents)
    )
    for document in documents:
        assert list(document) == ["CID", "data"]
        assert list(document["data"]) == ["pbs", "ts", "cid", "ct", "items"]
        assert all(
            list(item) == PAYLOAD_ITEM.names for item in document["data"]["items"]
        )


@pytest.mark.parametrize(("inner_cid", "indented"), [(True, False), (False, True)])
def test_templated_json_matches_per_document_serialization(lists, inner_cid, indented):
    features = {"ptc": 'a "b", c', "ipi": 2}
    documents_df = build_payload_documents(lists, 3, inner_cid, features)
    serialized_df = documents_df.select(serialize_json(col("document"), indented))
    assert rows_of(
        serialize_payloads(lists, 3, inner_cid, indented, features)
    ) == rows_of(serialized_df)


def test_payload_steps_produce_consistent_documents(spark, awkward_dir):
    envelopes_df = payload_steps.build_reco_envelope(spark, awkward_dir)
    json_strings = collect_column(
        payload_steps.serialize_json(spark, awkward_dir), "document"
    )
    expected_json = (
        json.dumps(row.asDict(recursive=True)) for row in envelopes_df.collect()
    )
    assert sorted(json.dumps(json.loads(text)) for text in json_strings) == sorted(
        expected_json
    )
    assert collect_column(envelopes_df, "CID") == collect_column(
        payload_steps.assign_cid(spark, awkward_dir), "cid"
    )


@pytest.mark.parametrize("count", [0, 1, 30])
def test_single_file_output_is_json_array_without_brackets(
    spark, tmp_path, monkeypatch, count
):
    make_df(
        spark, "recommendations", [(n, f'p{n},"é\\') for n in range(count)]
    ).write.parquet(f"{tmp_path}/in")
    write_payload_file(spark, tmp_path / "in", tmp_path / "out" / "bare.json", seed=1)
    # Simulate a file system without concat support for the second write.
    monkeypatch.setattr(storage, "CONCAT_CAPABILITY", "fs.capability.none")
    write_payload_file(
        spark, tmp_path / "in", tmp_path / "array.json", seed=1, as_array=True
    )
    text = (tmp_path / "out" / "bare.json").read_text()
    documents = json.loads(f"[{text}]")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["bare.json"]
    assert sorted(map(_get_product_ids, documents)) == sorted(
        [f"p{n}", '"é\\'] for n in range(count)
    )
    assert not any("cid" in document["data"] for document in documents)
    assert json.loads((tmp_path / "array.json").read_text()) == documents
    assert text.count("\n},\n{") == max(count - 1, 0)
    with pytest.raises(FileExistsError):
        write_payload_file(spark, tmp_path / "in", tmp_path / "array.json", seed=1)


def test_malformed_documents_are_reported_without_affecting_valid_documents(
    spark, tmp_path, caplog
):
    def make_document_json(cid):
        return json.dumps({"CID": cid, "data": {"items": [{"p": "a"}]}}, indent=4)

    # Intentionally malformed: the second document is truncated and the fourth has a type mismatch.
    json_strings = [
        make_document_json(1),
        make_document_json(2)[:30],
        make_document_json(3),
        make_document_json("four"),
        make_document_json(5),
    ]
    (tmp_path / "a.json").write_bytes(
        ",\n".join(json_strings).replace("\n", "\r\n").encode()
    )
    (tmp_path / "b.json").write_text(make_document_json(6) + "\n")
    parsed = read_payload_files(spark, tmp_path)
    assert read_document_texts(spark, tmp_path).count() == 6
    assert collect_column(parsed.documents, "CID") == [1, 3, 5, 6]
    assert parsed.unparsed.count() == 2
    assert "2 documents" in caplog.text


def test_clean_lists_is_idempotent(spark, awkward_dir, lists):
    products_df = Sources.in_folder(spark, awkward_dir).products
    cleaned_df = clean_lists(lists, products_df).select("membership_nbr", "prod_id")
    assert rows_of(
        clean_lists(cleaned_df, products_df).select("membership_nbr", "prod_id")
    ) == rows_of(cleaned_df)


def test_writes_one_file_per_task_without_concatenation(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.delattr(storage.Location, "write_copy")
    monkeypatch.delattr(storage.Location, "write_concatenation")
    write_payload_files(
        spark,
        get_table_path(awkward_dir, "recommendations"),
        tmp_path / "files",
        seed=1,
    )
    documents_per_file = [
        json.loads(f"[{path.read_text()}]")
        for path in (tmp_path / "files").glob("part-*")
    ]
    parsed = read_payload_files(spark, tmp_path / "files")
    assert len(documents_per_file) > 1 and parsed.unparsed.isEmpty()
    assert collect_column(parsed.documents, "CID") == sorted(
        document["CID"] for documents in documents_per_file for document in documents
    )
    assert (
        parsed.documents.count()
        == Sources.in_folder(spark, awkward_dir).recommendations.count()
    )
