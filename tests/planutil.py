def plan_text(df) -> str:
    """The executed physical plan, with scan metadata (pushed filters) in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()
