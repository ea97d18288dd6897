import datetime as dt

from harbourline.plans import sanctions_lists


def test_us_birth_details_and_addresses(spark):
    # made-up listing rows for the test
    entries = spark.createDataFrame(
        [
            (1, "DOE, John Paul", "individual", "DOB circa 1960; POB Sometown, New Land; x"),
            (2, "ROE, Ann", "individual", "DOB 1958 to 1960; nationality Y"),
            (3, "ACME LTD", "entity", "DOB 1990"),
            (4, "LEE, Kim", "Individual", "DOB 12 Jan 1970"),
            (5, "POE, Al", "individual", "Passport 123; POB Oldtown"),
        ],
        "SanctionID long, Name string, isIndividual string, details string",
    )
    addresses = spark.createDataFrame([(1, "1 Main St, Town"), (1, "-0- "), (5, "PO Box 9")], "SanctionID long, Address string")
    out = sanctions_lists.sanctions_us(entries, addresses)
    births = {r.SanctionID: (r.DOBString, r.DOB, r.MOB, r.YOBStart) for r in out["birth_dates"].collect()}
    assert births[1] == ("1960", dt.date(1960, 1, 1), 1, 1960)
    assert births[2] == ("1958 to 1960", None, 0, 0)
    assert births[5] == (None, None, 0, 0)
    assert set(births) == {1, 2, 5}
    cob = {r.SanctionID: r.COB for r in out["entities"].join(out["names"].select("SanctionID", "COB").distinct(), "SanctionID").collect()}
    assert cob[1] == "Land" and cob[5] == "Oldtown"
    names = out["names"].filter("SanctionID = 1").collect()
    assert len(names) == 3 * 2
    assert {r.Address for r in names} == {"1 Main St| Town", None}


def test_au_and_nz_keys(spark):
    au = spark.createDataFrame(
        [("A1", "Jo Bloggs", "INDIVIDUAL", "1 Jan 1970", "unknown", "x", dt.date(2024, 1, 1)),
         ("A2", "Org", "Entity", None, None, None, dt.date(2024, 1, 1))],
        "SanctionID string, Name string, Type string, DOBString string, COB string, Address string, `Control Date` date",
    )
    out = sanctions_lists.sanctions_au(au)
    ent = out["entities"].collect()
    assert [r.SanctionID for r in ent] == ["A1"] and ent[0]["Control Date"] == dt.date(2024, 1, 1)
    assert out["names"].first().COB is None
    nz = spark.createDataFrame(
        [("NZ-1", 7, "Smith", "Jane", "1980", "Aotearoa", None)],
        "Sanctions_List_Permanent_Reference_Number string, ID long, LastName string, Name_1 string, DOB_1 string, "
        "POB_1_Country string, Address string",
    )
    res = sanctions_lists.sanctions_nz(nz)
    for table in res.values():
        assert "Reference" in table.columns
    assert res["entities"].first().Name == "Jane Smith"
