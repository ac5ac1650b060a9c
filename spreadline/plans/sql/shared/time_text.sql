-- `ts` as text, with a six-digit fraction unless that is zero.
replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
