"""Jobs over stored tables: the surveillance cycle, ledger runs and stores."""
