"""Reading the input tables and writing results at the edges of a job."""
