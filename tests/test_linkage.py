from souk.plans.linkage import linked_accounts


def test_spellings_are_never_broadcast(spark, tmp_path, capsys):
    names = ["Anna Bergström", "Anna Bergstöm", "Carlos Medina", "Carlos Medinna", "Noor Haddad"]  # made up for the test
    spark.createDataFrame([(i, name, None, i % 2, 1980) for i, name in enumerate(names)],
                          "id long, full_name string, email string, market_id int, birth_year int").write.parquet(f"{tmp_path}/accounts")
    accounts = spark.read.parquet(f"{tmp_path}/accounts")  # Spark knows the size of files, and that these are small
    seen = []
    frame = type(accounts)
    checkpoint = frame.checkpoint

    def noted(self, *args, **kwargs):
        self.explain()
        seen.append(capsys.readouterr().out)
        return checkpoint(self, *args, **kwargs)

    frame.checkpoint = noted
    try:
        linked_accounts(accounts).count()
    finally:
        frame.checkpoint = checkpoint
    joined = [plan for plan in seen if "Join" in plan]
    assert joined and not any("BroadcastHashJoin" in plan for plan in joined)
