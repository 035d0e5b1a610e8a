UNPIVOT (SELECT * FROM signals_wide) ON COLUMNS(* EXCLUDE (date, ticker)) INTO NAME signal_name VALUE value
