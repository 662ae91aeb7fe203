"""Jobs: one function per report or table, each taking a session and a data folder."""
