"""Outputs: leaderboard text files, tables, JDBC and the message bus."""
