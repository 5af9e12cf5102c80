"""Column expressions. Nothing here runs a job, so all of it works on streams too."""
