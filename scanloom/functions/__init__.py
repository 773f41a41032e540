"""Column expressions for names, text, time and PDF syntax, plus numeric routines that run on Arrow batches."""
