"""Jobs over stored tables.  Each public function takes ``(spark, data_dir)`` plus
keyword parameters and returns the job's result DataFrame; jobs that maintain
tables write them under the session's shared folder (or ``out_dir``)."""
