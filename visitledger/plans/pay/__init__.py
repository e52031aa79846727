"""Monthly payroll for workers and supervisors, and the accounting reports derived from it."""
