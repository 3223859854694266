from ragline.plans.job_comparison import JOBS, compare_jobs, job_results, join_job_comparison


def test_results_of_each_job(spark):
    # Made-up records and codes.
    people = [(1, "/table1/a", "1,Ann,Female"), (2, "/table1/a", "2,Bo,Male"), (3, "/else/a", "3,Cy,Male"), (4, "/table1/a", "4,Other,Female"), (5, "/table1/a", "5"), (6, "/table1/a", "6,Other")]
    codes = [(0, "/table2/c", "Female,F"), (1, "/table2/c", "Male,M2"), (2, "/table2/c", "Male,M1"), (3, "/table2/c", "Other,O"), (4, "/misc/c", "Female,F")]
    people = spark.createDataFrame(people, "rec_id long, file_path string, line string")
    results = job_results(people, spark.createDataFrame(codes, "line_no long, file_path string, line string"))
    assert {r.rec_id: tuple(r[2:]) for r in results.collect()} == {
        1: (["F"], ["F"], ["F", "F"], ["F"]), 2: (["M1"], ["M1"], ["M1", "M2"], ["M1", "M2"]), 3: (["M1"], ["M1"], ["M1", "M2"], []),
        4: (["O"], ["F"], ["F", "F"], ["F"]), 5: ([], [], [], []), 6: (["O"], [], [], []),
    }
    assert {tuple(r) for r in compare_jobs(results).collect()} == {
        (JOBS[0], JOBS[1], 4, 1, 0, 1), (JOBS[0], JOBS[2], 1, 1, 0, 4), (JOBS[0], JOBS[3], 2, 2, 0, 2),
        (JOBS[1], JOBS[2], 2, 0, 0, 4), (JOBS[1], JOBS[3], 4, 1, 0, 1), (JOBS[2], JOBS[3], 3, 1, 0, 2),
    }
