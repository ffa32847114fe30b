"""Published table sets: stops, runs at the same time, definitions and views."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import types as T

from partstock.sources import store


@pytest.fixture
def tables(spark):
    return store.TableSet(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def written(tables, rows, schema):
    path = tables.new_run()
    tables.spark.createDataFrame(rows, schema).write.parquet(path)
    return path


def test_a_stopped_publish_leaves_the_tables_readable(spark, tables, monkeypatch):
    first = written(tables, [(1,)], "n int")
    tables.publish({"a": first})
    with monkeypatch.context() as m:
        # The run is stopped when its pointer is written but not yet in place.
        m.setattr(store.json, "dumps", lambda *_, **__: None)
        with pytest.raises(AttributeError):
            tables.publish({"a": "nowhere"})
    assert tables.current() == {"a": first}
    # A pointer that was cut short, as a run that wrote it in place would leave it.
    assert store.create_text(spark, f"{tables.pointers}/{2:012d}", '{"tables": {"a"')
    assert [r.n for r in tables.read("a").collect()] == [1]
    assert tables.publish({"b": first}) == 3 and tables.current() == {"a": first, "b": first}


def test_runs_at_the_same_time_keep_each_others_tables(spark, tables, monkeypatch):
    path = written(tables, [(1,)], "n int")
    # Another run takes the next number while this one is about to.
    create, others = store.create_text, iter(["x", "y"])

    def overtaken(spark, pointer, text):
        other = next(others, None)
        if other:
            monkeypatch.setattr(store, "create_text", create)
            tables.publish({other: path})
            monkeypatch.setattr(store, "create_text", overtaken)
        return create(spark, pointer, text)

    monkeypatch.setattr(store, "create_text", overtaken)
    tables.publish({"mine": path})
    assert set(tables.current()) == {"x", "y", "mine"}
    monkeypatch.setattr(store, "create_text", create)
    built_on = tables.snapshot()
    tables.publish({"x": [path, path]})
    with pytest.raises(store.Conflict):
        tables.publish({"x": path}, built_on=built_on)
    tables.publish({"y": None}, built_on=built_on)
    assert set(tables.current()) == {"x", "mine"} and tables.read("x").count() == 2


def test_definitions_outlast_refills(spark, tables):
    narrow = T.StructType.fromDDL("part string, price int")
    tables.publish({"p": written(tables, [("a", 24)], "part string, price int")}, {"p": narrow})
    old = tables.snapshot()
    # Another order of columns, one too few, one too many.
    refill = spark.createDataFrame([(7, "b", 1.5)], "price int, part string, other double")
    assert [tuple(r) for r in store.conformed(refill, tables.snapshot().definition("p")).collect()] == [("b", 7)]
    for ddl in ("part string, price double", "part string, price bigint", "part int, price int"):
        with pytest.raises(TypeError):
            store.conformed(spark.createDataFrame([], ddl), narrow)
    wide = T.StructType.fromDDL("price decimal(15,2), note string, part string")
    tables.publish({"p": written(tables, [("b", "new", 1)], "part string, note string, price int")}, {"p": wide})
    assert [(str(r.price), r.note, r.part) for r in tables.read("p").collect()] == [("1.00", "new", "b")]
    assert [(str(r.price), r.note, r.part) for r in old.read("p", wide).collect()] == [("24.00", None, "a")]
    assert [tuple(r) for r in old.read("p").collect()] == [("a", 24)]


def test_views_show_the_tables_of_their_snapshot(spark, tables):
    tables.publish({"a": written(tables, [(1,)], "n int")}, views={"doubled": "SELECT x.n + y.n AS n FROM {a} x JOIN {a} y ON x.n = y.n"})
    old = tables.snapshot()
    tables.publish({"a": written(tables, [(5,)], "n int")})
    assert [tables.snapshot().view("doubled").first().n, old.view("doubled").first().n] == [10, 2]
    with pytest.raises(KeyError):
        old.view("other")


def test_many_runs_at_once(spark, tables):
    path = written(tables, [(1,)], "n int")
    with ThreadPoolExecutor(4) as pool:
        done = list(pool.map(inheritable_thread_target(spark)(lambda k: tables.publish({f"t{k}": path})), range(12)))
    assert len(done) == 12 and tables.current().keys() == {f"t{k}" for k in range(12)}
