-- uses: flags_by_moment
SELECT * EXCLUDE (moment) FROM flags_by_moment WHERE moment = 'submitted'
