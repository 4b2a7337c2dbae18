SELECT * FROM matter_balances
