"""Domain jobs. Each module holds DataFrame-to-DataFrame steps and the runnable
jobs that read the raw tables from a source folder, plus reference SQL that
states a job's result independently of Spark."""
