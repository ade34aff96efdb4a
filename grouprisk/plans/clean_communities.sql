SELECT community_id,
       CASE WHEN racepctblack >= racePctWhite AND racepctblack >= racePctAsian AND racepctblack >= racePctHisp THEN 'black'
            WHEN racePctWhite >= racePctAsian AND racePctWhite >= racePctHisp THEN 'white'
            WHEN racePctAsian >= racePctHisp THEN 'asian'
            ELSE 'hispanic' END AS pluralityRace,
       * EXCLUDE (community_id, racepctblack, racePctWhite, racePctAsian, racePctHisp)
FROM communities
