"""Loading exports from text files; all lines here are made up for the tests."""
from tablewright.plans.movie_load import load_movie_files, read_export


def test_every_line_is_accounted_for(spark, tmp_path):
    files = {"links/a.csv": "movieId,imdbId,tmdbId\r\n1,0000002,3\r1,2,\n1,2\n\n", "movies/x.csv": '1,"A, ""B""",War\n2,b\nx,y,z\n', "movies/y.csv": "3,C,War,more\n",
             "ratings/r.csv": "1,1,4.5,100\n1,1,4.5,100\n1,1,4.5\n1,1,NA,5\n1,1,4,5,\n", "tags/t.csv": "1,1,a,b,100\n1,1,a,\n1,1,7\n1,1,a,x\n"}
    for _ in range(2):  # a second load replaces the first
        for name, text in files.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_bytes(text.encode())
        found = {(r.export, r.outcome): r.lines for r in load_movie_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
        assert found == {("links", "clean"): 1, ("links", "trailing_comma"): 1, ("links", "field_count"): 2, ("links", "bad_value"): 1,
                         ("movies", "clean"): 2, ("movies", "field_count"): 1, ("movies", "bad_value"): 1,
                         ("ratings", "clean"): 2, ("ratings", "field_count"): 2, ("ratings", "bad_value"): 1,
                         ("tags", "clean"): 1, ("tags", "trailing_comma"): 1, ("tags", "field_count"): 1, ("tags", "bad_value"): 1}
    assert sorted(map(tuple, read_export(spark, f"{tmp_path}/out", "movies").collect())) == [(1, 'A, "B"', "War"), (3, "C", "War")]
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").collect()
    assert len(rejects) == 12 and ("tags", "1,1,7", "field_count") in [(r.export, r.line, r.reason) for r in rejects]
