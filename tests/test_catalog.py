from pyspark.sql import functions as F

from landfall import tables as tb
from landfall.operators import catalog as cat
from landfall.plans.common import fresh_database
from landfall.plans.sql import run_sql


def test_create_tables_is_repeatable_with_declared_types(spark):
    database = fresh_database(spark, "catalog")
    cat.create_tables(spark, database, with_lineage=False)
    cat.create_tables(spark, database, with_lineage=False)
    for spec in tb.TICKET_TABLES.values():
        got = [(f.name, f.dataType.simpleString()) for f in spark.table(f"`{database}`.`{spec.name}`").schema]
        want = [(c.name, c.spark_type.simpleString()) for c in spec.columns]
        assert got == want
    registry = sorted(map(tuple, spark.table(f"`{database}`.{cat.TABLE_REGISTRY}").collect()))
    assert registry == sorted((s.id, s.name) for s in tb.TICKET_TABLES.values())


def test_holiday_defaults_to_false_when_omitted(spark):
    database = fresh_database(spark, "defaults")
    cat.create_tables(spark, database, [tb.DATE_TABLE], with_lineage=False)
    spark.sql(f"INSERT INTO `{database}`.`date` (dateid, caldate, day, week, month, qtr, year) "
              "VALUES (1, DATE'2022-01-01', 'SAT', 52, 'JAN', '1', 2022)")
    row = run_sql(spark, f"SELECT holiday, day FROM `{database}`.`date` WHERE dateid = 1").first()
    assert row.holiday is False and row.day == "SAT"
    frame = spark.createDataFrame([(2,)], "dateid int")
    assert cat.align_to_table(frame, tb.DATE_TABLE).first().holiday is False


def test_char_columns_read_back_padded(spark):
    database = fresh_database(spark, "padding")
    cat.create_tables(spark, database, [tb.VENUE], with_lineage=False)
    spark.sql(f"INSERT INTO `{database}`.venue VALUES (1, 'Hall', 'Avon', 'N', 10)")
    assert spark.table(f"`{database}`.venue").select(F.length("venuestate")).first()[0] == 2
