-- uses: lenient_cast
SELECT * FROM lenient_cast WHERE epiweek BETWEEN chunk_start AND chunk_end
