"""Role-aware list and count predicates, and marking notifications as read."""

from supplydesk.operators import views as V
from supplydesk.operators.inbox import mark_read
from tests.golden import AS_OF, requests_df


def test_list_page_and_count_for_viewers(spark):
    r = requests_df(spark)
    page = V.list_requests(r, AS_OF, role="executor", user="EXEC1 ")
    assert [x["id"] for x in page.orderBy("row_no").collect()] == [11, 4, 3]
    assert V.count_requests(r, AS_OF, role="technologist").first()["n"] == 7
    assert V.count_requests(r, AS_OF, view="deleted").first()["n"] == 12
    assert V.count_requests(r, AS_OF, filters={"status": "completed"}).first()["pages"] == 1


def test_mark_read_by_id(spark):
    n = spark.createDataFrame([(1, "a", False), (2, "a", None), (3, "b", False)],
                              "id long, username string, is_read boolean")
    out = {x["id"]: x["is_read"] for x in mark_read(
        n, spark.createDataFrame([(2,)], "id long"), by="id").collect()}
    assert out == {1: False, 2: True, 3: False}
